"""The corpus operators against plain versions of what they compute, on small made-up rows."""

import random
import re
import uuid
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from veilstream.llm.components import connected_components
from veilstream.llm.context_mixing import score_documents
from veilstream.llm.imatch import build_lexicon, fingerprints, likeness
from veilstream.llm.line_templates import cut_lines, drop_recurring_lines
from veilstream.llm.mixing import mix_sources, schedule, slots_of
from veilstream.llm import context_mixing, families, near_duplicates
from veilstream.llm.near_duplicates import near_duplicate_groups
from veilstream.llm.page_text import extract_main_text, shared_lines
from veilstream.llm.quality import judge_documents
from veilstream.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, source string, lang string, grams string, score string"


def prose(rng, n):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "un"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def rows_of(texts):
    return [(i, t, f"s{i % 3}", "en", "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def odd_rows():
    """Null and empty texts, repeated rows, a null id, other white space and a very long text."""
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "one two", prose(rng, 30_000), "é 漢字 x \U0001f600", *(prose(rng, 60) for _ in range(25))]
    rows = rows_of(texts)
    return rows + [rows[5], rows[9], rows[9], (None, texts[10], None, None, None, None), (None, None, None, None, None, None)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))


@pytest.mark.parametrize("size, percent, tile", [(3, 90, 1024), (5, 80, 1024), (5, 80, 8)])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, size, percent, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    monkeypatch.setattr(families, "TILE", tile)
    rng = random.Random(size)
    texts = [None, "", "one", "one", "ONE", "one two"]
    for n in (12, 40, 150):
        base = prose(rng, n).split()
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, n // 25))):
                copy[rng.randrange(len(copy))] = prose(rng, 1)
            texts.append(" ".join(copy))
    rows = rows_of(texts)
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    changed = True
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}
    assert len(links) > 50


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}


def test_schedule_deviates_by_less_than_a_block():
    slots = slots_of([5, 1, 1, 0.3, 8], 200)
    given = Counter()
    for t, (i, j) in enumerate(schedule(slots)):
        assert given[i] == j
        given[i] += 1
        assert all(abs(given[k] - s * (t + 1) / 200) < 1 for k, s in enumerate(slots))


def test_mix_places_every_row_once(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    got = mix_sources(docs, {"s0": 2, "s1": 1}, block_rows=2).collect()
    assert sorted(r.position for r in got) == list(range(len(odd_rows)))
    assert Counter((r.doc_id, r.source) for r in got) == Counter((r[0], r[2]) for r in odd_rows)
    assert mix_sources(docs.limit(0)).count() == 0


def test_recurring_lines_go_and_copies_stay(spark):
    rng = random.Random(5)
    notice = "You are reading page {} of the public archive"
    own = [[prose(rng, 12) for _ in range(6)] for _ in range(12)]
    texts = ["\n".join([*lines[:3], notice.format(i), *lines[3:]]) for i, lines in enumerate(own)]
    copies = "\n".join(prose(rng, 12) for _ in range(6))
    texts += [copies + f"\nread {i}" for i in range(20)] + [None, ""]
    got = {r.doc_id: r for r in drop_recurring_lines(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert all(got[i].text == "\n".join(lines) and got[i].lines_dropped == 1 for i, lines in enumerate(own))
    assert all(got[i].text == texts[i] and got[i].lines_dropped == 0 for i in range(12, len(texts)))


def test_notices_go_however_many_near_copies_hold_them(spark):
    rng = random.Random(11)
    notice, passage = [prose(rng, 9) for _ in range(8)], prose(rng, 70)
    unrelated = [[prose(rng, 14) for _ in range(3)] for _ in range(60)]
    base = [prose(rng, 25) for _ in range(6)]
    texts = ["\n".join([*lines, *notice, "Rights reserved."]) for lines in unrelated]
    for _ in range(300):
        copy = [line.split() for line in base]
        for _ in range(4):
            line = rng.choice(copy)
            line[rng.randrange(len(line))] = prose(rng, 1)
        texts.append("\n".join([*map(" ".join, copy), notice[0]]))
    alone = [[prose(rng, 30) for _ in range(2)] for _ in range(2)]
    texts += ["\n".join([*lines, passage]) for lines in alone]
    got = {r.doc_id: r.text for r in drop_recurring_lines(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert all(got[i] == "\n".join(lines) for i, lines in enumerate(unrelated))
    assert all(got[i] == texts[i].rpartition("\n")[0] for i in range(60, 360))
    assert [got[360], got[361]] == ["\n".join(lines) for lines in alone]


@pytest.mark.parametrize("letters, space, n", [("abcdefgh", " ", 15), ("αβγδεζηθ", " ", 60), ("कखगघचछजझ", " ", 60), ("天地玄黄宇宙洪荒日月", "", 60)])
def test_shared_lines_go_in_any_script(spark, letters, space, n):
    rng = random.Random(13)
    text = lambda k: space.join("".join(rng.choice(letters) for _ in range(rng.randint(3, 7))) for _ in range(k))
    own, notice = [text(n) for _ in range(200)], text(8)
    got = drop_recurring_lines(spark.createDataFrame(rows_of([f"{t}\n{notice}" for t in own]), SCHEMA)).collect()
    assert {r.doc_id: r.text for r in got} == dict(enumerate(own))


def test_texts_are_hashed_once_and_not_for_each_line(spark, capsys):
    lines = cut_lines(spark.createDataFrame([("one 12\n \ntwo",), (None,)], "text string"), F.col("text"))
    assert sorted(r.line for r in lines.collect()) == ["one 0", "two"]
    lines.explain()
    for_each_line, _, for_each_text = capsys.readouterr().out.partition("Generate explode")
    assert "xxhash64" not in for_each_line and for_each_line.count("regexp_replace") == 1 and "xxhash64" in for_each_text


def test_lines_of_odd_rows(spark, odd_rows):
    docs = spark.createDataFrame(odd_rows, SCHEMA)
    assert Counter(drop_recurring_lines(docs).drop("lines_dropped").collect()) == Counter(docs.collect())
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_fingerprints_tell_edits_from_other_texts(spark, odd_rows):
    rng = random.Random(8)
    texts = [prose(rng, 80) for _ in range(40)]
    edited = [t[:len(t) * 4 // 5] + " " + prose(rng, 16) for t in texts]
    docs = spark.createDataFrame(rows_of(texts + edited + texts[:2]), SCHEMA)
    lexicon = build_lexicon(docs, most_share=0.2)
    prints = {r.doc_id: r.fingerprint for r in fingerprints(docs, lexicon, ["doc_id"]).collect()}
    assert prints[0] == prints[80] and prints[1] == prints[81]
    pairs = spark.createDataFrame([(prints[i], prints[i + 40], prints[(i + 1) % 40]) for i in range(40)], "a string, b string, c string")
    near = pairs.select(likeness(F.col("a"), F.col("b")).alias("edited"), likeness(F.col("a"), F.col("c")).alias("other")).collect()
    assert sum(r.edited > r.other for r in near) > 35
    odd = spark.createDataFrame([r for r in odd_rows if r[0] is not None], SCHEMA).dropDuplicates(["doc_id"])
    assert fingerprints(odd, build_lexicon(odd), ["doc_id"]).filter("length(fingerprint) = 512").count() == 32


def test_near_copies_agree_however_many_there_are(spark):
    rng = random.Random(12)
    vocabulary = [prose(rng, 1) + str(i) for i in range(900)]
    text = lambda: [rng.choice(vocabulary) + rng.choice(["", "", "s"]) for _ in range(90)]
    base, texts = text(), [" ".join(text()) for _ in range(300)]
    for _ in range(150):
        copy = list(base)
        for _ in range(3):
            copy[rng.randrange(90)] = prose(rng, 1)
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    prints = {r.doc_id: r.fingerprint for r in fingerprints(docs, build_lexicon(docs, most_share=0.1), ["doc_id"]).collect()}
    pairs = spark.createDataFrame([(prints[i], prints[i + 1], prints[i - 300]) for i in range(300, 449)], "a string, b string, c string")
    near, other = pairs.select(F.avg(likeness(F.col("a"), F.col("b"))), F.avg(likeness(F.col("a"), F.col("c")))).first()
    assert near > 0.6 and other < 0.2


def test_shards_are_gapless_and_keep_copies_together(spark, odd_rows):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(300)] + ["the same text"] * 3 + [None]
    got = assign_shards(spark.createDataFrame(rows_of(texts), SCHEMA), 4).collect()
    slots, size = defaultdict(list), Counter()
    for r in got:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(slots) == 4
    assert max(size.values()) < 1.05 * min(size.values())
    assert len({r.shard for r in got if 300 <= r.doc_id < 303}) == 1
    odd = spark.createDataFrame(odd_rows, SCHEMA)
    assert assign_shards(odd, 4).count() == len(odd_rows) and assign_shards(odd.limit(0), 4).count() == 0


def test_groups_of_up_to_a_shard_stay_whole(spark):
    rng = random.Random(15)
    texts = [prose(rng, 20) for _ in range(360)] + [prose(rng, 20)] * 40  # the copies make up 0.4 of a shard
    got = assign_shards(spark.createDataFrame(rows_of(texts), SCHEMA), 4).collect()
    size = Counter()
    for row in got:
        size[row.shard] += row.size
    assert len({row.shard for row in got if row.doc_id >= 360}) == 1 and max(size.values()) < 1.05 * min(size.values())


def test_quality_rules(spark, odd_rows):
    rng = random.Random(4)
    good = [prose(rng, 120) for _ in range(60)]
    junk = [" ".join(w + "###" for w in prose(rng, 120).split()) for _ in range(30)]
    loops = ["again and again " * 40, "short text"]
    docs = spark.createDataFrame(rows_of(good + junk + loops), SCHEMA)
    got = {r.doc_id: r for r in judge_documents(docs, docs.filter("doc_id < 40")).collect()}
    assert sum(got[i].kept for i in range(60)) >= 55
    assert not any(got[i].kept for i in range(60, 92)) and got[90].base_failed and got[91].base_failed
    assert got[60].n_symbols == 360 and got[90].n_repeat_words == got[90].n_words == 120
    odd = spark.createDataFrame(odd_rows, SCHEMA)
    assert judge_documents(odd, odd.limit(0)).count() == len(odd_rows)
    assert judge_documents(odd.limit(0), odd).count() == 0


def test_token_counts_of_scored_texts(spark, odd_rows):
    rng = random.Random(6)
    docs = spark.createDataFrame(rows_of([prose(rng, 150) for _ in range(80)]), SCHEMA)
    held = F.col("doc_id") % 4 == 0
    got = score_documents(docs, held).collect()
    train = Counter(w for r in docs.collect() if r.doc_id % 4 for w in [*words(r.text), None])
    total, distinct = sum(train.values()), len(train)
    for r, text in ((r, rows.text) for r in got for rows in docs.filter(F.col("doc_id") == r.doc_id).collect()[:1] if r.doc_id < 5):
        tokens = [*words(text), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in train for t in tokens), total)
        assert r.base_score == pytest.approx(sum(np.log10((train[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens))
    odd = spark.createDataFrame(odd_rows, SCHEMA)
    assert score_documents(odd, held).filter("score < 0").count() == len(odd_rows)
    assert score_documents(odd.limit(0), held).count() == 0


@pytest.mark.parametrize("shared", [1 << 17, 4])
def test_model_sees_word_order_and_beats_counts_on_held_out_texts(spark, monkeypatch, shared):
    monkeypatch.setattr(context_mixing, "SHARED_WORDS", shared)
    rng = random.Random(14)
    lists = [[prose(rng, 1) + str(i * 10 + k) for k in range(10)] for i in range(6)]
    texts = [[rng.choice(lists[i % 6]) for i in range(120)] for _ in range(60)]
    mixed = [rng.sample(t, len(t)) for t in texts[:20]]
    docs = spark.createDataFrame(rows_of([" ".join(t) for t in texts + mixed]), SCHEMA)
    got = {r.doc_id: r for r in score_documents(docs, ~F.col("doc_id").between(20, 59)).collect()}
    assert all(got[i].score > got[i + 60].score + 20 and got[i].score > got[i].base_score for i in range(20))
    assert all(got[i].base_score == pytest.approx(got[i + 60].base_score) for i in range(20))


def test_a_new_word_is_spelled_once_for_all_texts(spark, monkeypatch, tmp_path):
    spell = context_mixing.spell

    def noted(words):
        with open(tmp_path / uuid.uuid4().hex, "wb") as f:
            f.write(b" ".join(words))
        return spell(words)

    monkeypatch.setattr(context_mixing, "spell", noted)
    rng = random.Random(16)
    texts = [prose(rng, 50) for _ in range(40)] + [f"{prose(rng, 50)} brandnew" for _ in range(8)]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(8)
    assert score_documents(docs, F.col("doc_id") >= 40).filter("score < 0").count() == 48
    assert sum(f.read_bytes().split().count(b"brandnew") for f in tmp_path.iterdir()) == 1


def test_main_text_of_pages(spark):
    menu = "<ul><li>Home</li><li>About us</li></ul>"
    plain = [(i, f"http://a.example/x/{i}", f"<body>{menu}<p>Story {i}&amp;\n more</p><p>Contact</p>") for i in range(4)]
    marked = (9, "http://b.example/", "<nav>Menu</nav><script>x<p></script><article><h1>T</h1><p>One<br>two<div class='comments'><p>Hi</div>"
                                      "<p>&lt;b&gt;</article><footer>f")
    rows = [*plain, marked, (10, None, None), (11, "http://[bad", "<p>x"), (None, "http://a.example/y", "")]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)).collect()}
    assert len(got) == len(rows)
    assert got[9].text == "T\nOne two\n<b>" and got[11].text == "x" and got[10].text == "" and got[10].n_chars == 0
    assert sum(got[i].text == f"Story {i}& more" for i in range(4)) >= 3


def test_comments_in_articles_of_their_own_go(spark):
    page = ("<main><article><h1>T</h1><p>Text</p></article><section class='comments'><article><p>First</p></article>"
            "<article><p>Second</p></article></section><p>End</p></main>")
    rows = spark.createDataFrame([(1, "http://a.example/", page)], "page_id long, url string, html string")
    assert extract_main_text(rows).first().text == "T\nText\nEnd"


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 9))] for _ in range(2))
        best = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1, j + 1] = best[i, j] + 1 if x == y else max(best[i, j + 1], best[i + 1, j])
        assert len(shared_lines(a, b)) == best[-1, -1]
