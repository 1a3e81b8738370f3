"""The chosen-path similarity join against all pairs, on small made-up texts."""

import random
import re
from itertools import combinations

import pytest

import veilstream.llm.chosen_path as chosen_path
import veilstream.llm.families as families

SCHEMA = "doc_id long, text string, tokens string, head string, family string"


def prose(rng, n):
    return [" ".join(rng.choice(["ka", "lo", "mi", "ter", "un"]) for _ in range(3)).replace(" ", "") + str(rng.randint(0, 40)) for _ in range(n)]


def edited(rng, words, edits):
    copy = list(words)
    for _ in range(edits):
        copy[rng.randrange(len(copy))] = prose(rng, 1)[0]
    return " ".join(copy)


def expected(rows, size, percent):
    sets, groups = {}, {}
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc_id] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
        groups[doc_id] = {doc_id}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and groups[a] is not groups[b]:
            groups[a] |= groups[b]
            for i in groups[b]:
                groups[i] = groups[a]
    return {i: (len(sets[i]), min(groups[i])) for i in sets}


@pytest.mark.parametrize("limits", [{}, {"NODE": 8, "TILE": 16, "LEADERS": 2}])
def test_groups_match_all_pairs(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(chosen_path if hasattr(chosen_path, name) else families, name, value)
    rng = random.Random(7)
    texts = [None, "", "\t\n ", "one", "One", "one two", "one two", " ".join(prose(rng, 30_000))]
    for n, copies in ((12, 30), (60, 90), (200, 30)):
        base = prose(rng, n)
        texts += [edited(rng, base, rng.randint(0, max(1, n // 40))) for _ in range(copies)]
    passage = prose(rng, 40)  # common to texts that are no copies of each other
    texts += [" ".join(passage + prose(rng, 45)) for _ in range(40)]
    rows = [(i, t, "clash", "clash", None) for i, t in enumerate(texts)]
    want = expected(rows, 3, 85)
    docs = spark.createDataFrame([*rows, rows[9], rows[9], (None, texts[9], None, None, None)], SCHEMA)
    got = chosen_path.chosen_path_groups(docs, 3, 85).collect()
    assert len(got) == len(rows) + 3
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == want
    assert [(r.n_shingles, r.component_id) for r in got if r.doc_id is None] == [(want[9][0], None)]
    assert len({root for _, root in want.values()}) < len(rows) - 60


def test_empty_table(spark):
    assert chosen_path.chosen_path_groups(spark.createDataFrame([], SCHEMA)).count() == 0
