"""Calls to a name service and a model: none is made twice, whatever stops or starts again."""

import glob
import json
import os
import sys
import uuid

import pytest
from pyspark import cloudpickle

from veilstream.plans import inference as I

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # Python workers don't have this file


class CountingClient:
    """A made-up service that notes every call in a folder."""

    def __init__(self, folder):
        self.folder = folder

    def note(self, text):
        with open(os.path.join(self.folder, uuid.uuid4().hex), "w") as f:
            f.write(text)

    def get(self, name, timeout):
        self.note(name)
        if name.startswith("A"):
            raise TimeoutError("too slow")
        return 200, json.dumps({"gender": "female", "probability": 0.9})

    def generate(self, prompt):
        self.note(prompt)
        return prompt[-20:]


def calls(folder):
    return sorted(open(f).read() for f in glob.glob(f"{folder}/*"))


def test_answered_prompts_are_not_asked_again(spark, odd, tmp_path, monkeypatch):
    folder, out = str(tmp_path / "calls"), str(tmp_path / "out")
    os.mkdir(folder)
    run = lambda: I.resume_batch_summaries(spark, odd, lambda settings: CountingClient(folder), output=out, steps=3)
    with monkeypatch.context() as patch:
        append, done = I.CallLog.append, []

        def stop_later(log, rows):
            if done:
                raise KeyboardInterrupt
            done.append(append(log, rows))
        patch.setattr(I.CallLog, "append", stop_later)
        with pytest.raises(KeyboardInterrupt):
            run()
    before = len(calls(folder))
    rows = {r.question_id: r for r in run().collect()}
    asked = calls(folder)
    assert 0 < before < len(asked) == len(set(asked))
    prompts = {r.question_id: r.prompt for r in I.render_prompts(spark, odd).collect()}
    answered = {prompts.get(r.question_id) for r in I.model_calls(spark, odd).filter("status = 'ok'").collect()} - {None}
    assert set(asked) == set(prompts.values()) - answered - {None} and set(rows) == set(prompts)
    assert all((r.action == "skipped") == (prompts[i] is None) and (r.response is not None) == (r.action == "called") for i, r in rows.items())
    assert {r.action for r in run().collect()} == {"skipped", "kept"} and calls(folder) == asked
