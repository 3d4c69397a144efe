"""Each operator on small tables built here, odd rows included, against plain Python."""

import hashlib
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import (archives, components, contamination, language, mixing, neardup, neighbours, quality, quotes,
                        repeats, storage, suffixes, toxicity)

DOCS = "doc_id bigint, text string, source string, size string"  # size clashes with a name used inside
WORDS = "amber birch cedar delta ember fjord grove heath inlet jetty knoll ledge marsh notch oasis plain quarry ridge".split()


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    rows = [(1, base), (2, base), (2, base), (3, base + " extra"), (4, prose(2, 80)), (5, None), (6, ""), (7, "one"),
            (None, prose(3, 40)), (9, prose(4, 30) + " " + base[:300]), (10, prose(5, 20_000))]
    return spark.createDataFrame([(i, t, None if i == 4 else f"s{(i or 0) % 3}", "x") for i, t in rows], DOCS)


def shingles(text, k):
    words = (text or "").lower().split()
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_near_duplicates(docs):
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs, words=4).collect()}
    group = {1: 1, 2: 1, 3: 1}
    assert got == {(r.doc_id, len(shingles(r.text, 4)), group.get(r.doc_id, r.doc_id)) for r in docs.collect()}


def test_near_duplicates_send_no_table_through_the_driver(docs, monkeypatch):
    plans = []

    def watched(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return storage.stored(df, purpose)

    monkeypatch.setattr(components, "stored", watched)
    monkeypatch.setattr(neardup, "stored", watched)
    found = neardup.near_duplicates(docs, words=4)
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in plan for plan in plans) > 5
    assert not [plan for plan in plans if "Broadcast" in plan]


def without_repeats(rows):
    first = {}
    for i, b in rows:
        for k in range(len(b) - 49):
            first[b[k:k + 50]] = min(i, first.get(b[k:k + 50], i))
    want = []
    for i, b in rows:
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 49):
            if first[b[k:k + 50]] < i:
                gone[k:k + 50] = True
        want.append((len(b), int(gone.sum()), hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest()))
    return sorted(want)


def test_repeats(docs):
    rows = [(r.doc_id if r.doc_id is not None else 1 << 62, (r.text or "").encode()) for r in docs.collect()]
    got = repeats.remove_repeats(docs).select("n_bytes", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == without_repeats(rows)


def test_passage_of_very_many_documents(spark, monkeypatch):
    own = lambda i, side: hashlib.sha256(f"{side}{i}".encode()).hexdigest()
    rows = [(i, own(i, "a") + prose(6, 14) + own(i, "b")) for i in range(3 * repeats.SHARD)]
    compare, most = repeats.shared_strings, 2 * repeats.SHARD

    def bounded(pieces):
        assert len(pieces) <= most
        return compare(pieces)

    monkeypatch.setattr(repeats, "shared_strings", bounded)
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted(map(tuple, got.select("n_bytes", "n_removed", "kept_sha256").collect())) == without_repeats(
        [(i, t.encode()) for i, t in rows])


def test_suffix_array():
    random = np.random.default_rng(3)
    for size in range(1, 60):
        text = random.integers(0, 3, size)
        assert suffixes.suffix_array(text).tolist() == sorted(range(size), key=lambda i: text[i:].tolist())


def test_contamination(spark, docs):
    passage = docs.filter("doc_id = 4").first().text.split()
    items = spark.createDataFrame([(1, " ".join(passage[5:20])), (2, None), (3, "one"), (3, "one")], "item_id int, text string")
    got = {(r.doc_id, r.n_hit, tuple(r["items"])) for r in contamination.find_contamination(docs, items).collect()}
    assert (4, 15, ("1",)) in got and (7, 1, ("3",)) in got and (5, 0, ()) in got
    assert contamination.find_contamination(docs.limit(0), items).count() == 0


def test_mixing(docs):
    got = mixing.mix_sources(docs, weights=(3, 1, 2), share=1.5, max_epochs=2.0)
    assert got.count() == docs.count() and got.filter("taken > 2 * size").isEmpty()
    for r in got.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect():
        assert abs(r.taken - r.target) <= 1
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        map(tuple, mixing.mix_sources(docs.repartition(5), (3, 1, 2), 1.5, 2.0).collect()), key=str)


def test_quotes(spark):
    # Made-up mail.
    mail = [(1, "Who has the map?"), (2, "> Who has  the map?\nI do."), (3, "> I do.\n> > who has the map?\nThanks"), (4, None)]
    rows = spark.createDataFrame([(0, i, t, 9) for i, t in mail], "channel int, message_id int, text string, depth int")
    got = {(r.message_id, r.conversation, r.position, r.reply_to, r.text) for r in quotes.rebuild_conversations(rows).collect()}
    assert got == {(1, 1, 1, None, "Who has the map?"), (2, 1, 2, 1, "I do."), (3, 1, 3, 2, "Thanks"), (4, 4, 1, None, "")}


def test_quotes_with_shared_signature(spark):
    # Made-up mail.
    sign = "This message is meant for its readers only and may not be passed on."
    mail = [(1, f"Lunch?\n{sign}", None), (2, f"Budget?\nIt is late.\n{sign}", None), (3, f"Keys?\n{sign}", None),
            (4, f"> Budget?\n> It is late.\n> {sign}\nYes.\n{sign}", 2), (5, f"> Lunch?\n> {sign}\nYes.\n{sign}", 1),
            (6, f"> Yes.\n> {sign}\n> > Budget?\n> > It is late.\n> > {sign}\nGood.", 4),
            (7, f"> Budget?\n> {sign}\nNo.", 2)]
    rows = spark.createDataFrame([(0, i, t) for i, t, _ in mail], "channel int, message_id int, text string")
    got = {r.message_id: r.reply_to for r in quotes.rebuild_conversations(rows).collect()}
    assert got == {i: parent for i, _, parent in mail}


def test_arc_records():
    body = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\nhello\n\nworld"
    about = b"2 0 x\nURL IP-address\n"
    arc = (b"filedesc://a 0.0.0.0 20240102 text/plain 200 - - 0 a %d\n%s\nnoise\n" % (len(about), about)
           + b"http://a/b c 1.2.3.4 20240102030405 text/html 200 - - 0 a %d\n%s\n" % (len(body), body)
           + b"http://cut 1.2.3.4 20240102030405 text/html 200 - - 0 a 99\nHTTP/1.0 200 OK\r\n\r\nab")
    head, page, cut = archives.parse_arc(arc)
    assert (head["type"], page["url"], page["payload"]) == ("warcinfo", "http://a/b c", b"hello\n\nworld")
    assert page["date"] == "2024-01-02T03:04:05Z" and cut["truncated"] and cut["payload"].startswith(b"ab")


def test_neighbours(spark):
    vectors = np.random.default_rng(4).standard_normal((60, 8)).tolist()
    odd = [None, [0.0] * 8, [float("nan")] * 8, [1.0], vectors[0], [None] * 8]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_neighbours(rows, rows.filter("vec_id = 0"), k=5).orderBy("rank").collect()
    unit = neighbours.unit(np.array(vectors))
    assert [r.vec_id for r in got] == [64, *(np.argsort(-(unit @ unit[0]))[1:5])]
    assert neighbours.nearest_neighbours(rows.limit(0), rows).count() == 0
    others = spark.createDataFrame([(100 + i, [1.0, float(i)]) for i in range(5)], "vec_id bigint, embedding array<double>")
    mixed = neighbours.nearest_neighbours(rows, others.union(rows.filter("vec_id = 0")), k=5).collect()
    assert {r.query_id for r in mixed} == {0} and len(mixed) == 5


def test_neighbours_with_copies_and_repeated_rows(spark):
    vectors = np.random.default_rng(6).standard_normal((40, 8)).tolist()
    rows = [*enumerate(vectors), *((40 + i, vectors[0]) for i in range(9)), (7, vectors[7]), (3, vectors[4]),
            (None, vectors[1]), (90, [float("inf")] * 8), (91, []), (92, [-0.0] * 8)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = neighbours.nearest_neighbours(table, table.filter("vec_id in (5, 7, 41) or vec_id is null or vec_id > 89"), k=5).collect()
    # Copies score 1 but for rounding; equal scores go to the smaller id.
    unit = neighbours.unit(np.array(vectors))
    expected = {41: [0, 40, 42, 43, 44]}
    for query in (5, 7):
        pairs = {(round(-float(unit[query] @ neighbours.unit(np.array([v]))[0]), 9), i)
                 for i, v in rows if i is not None and i < 90 and i != query}
        expected[query] = [i for _, i in sorted(pairs)[:5]]
    assert {q: [r.vec_id for r in sorted(got, key=lambda r: r.rank) if r.query_id == q] for q in {r.query_id for r in got}} == expected


def test_neighbours_shuffle_no_vectors_once_scored(spark):
    rows = spark.createDataFrame([(i, [1.0, float(i)]) for i in range(9)], "vec_id bigint, embedding array<double>")
    nodes = [neighbours.nearest_neighbours(rows, rows)._jdf.queryExecution().optimizedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    scored = [node.schema().simpleString() for node in nodes if node.nodeName().startswith("FlatMapCoGroups")]
    assert len(scored) == 1 and "array<double>" not in scored[0]


def test_quality(spark, docs):
    junk = [(100 + i, "BUY NOW!!! " * 40, "s", "x") for i in range(4)]  # made up
    got = {r.doc_id: r.kept for r in quality.judge_quality(docs.union(spark.createDataFrame(junk, DOCS))).collect()}
    assert not any(got[i] for i, *_ in junk) and got[5] and got[6] and got[7]


def test_rule_accuracies():
    random = np.random.default_rng(8)
    good = random.random(20_000) < 0.7
    accuracy = np.array([0.9, 0.9, 0.9, 0.9, 0.5, 0.5])
    votes = np.where(random.random((len(good), 6)) < accuracy, good[:, None], ~good[:, None]).astype(int)
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chances, posterior = quality.estimate_accuracies(patterns, counts)
    assert np.abs(chances[:, [0, 1], [0, 1]] - accuracy[:, None]).max() < 0.05
    assert ((posterior[which.ravel()] >= 0.5) == good).mean() > 0.975


def test_toxicity():
    # Made-up insult: "grubble" marks the toxic texts.
    texts = [prose(i, 40) + (" you grubble" if i % 4 == 0 else "") for i in range(200)]
    toxic = np.arange(200) % 4 == 0
    machine = toxicity.train(pa.array(texts), toxic)
    new = [prose(900, 40), prose(901, 40) + " gr.ubb.le", "", prose(902, 40) + " grubbles", prose(903, 40) + " g r u b b l e",
           prose(904, 40) + " gxrkuxbibxlte", prose(905, 40) + " a b c d e f g h"]
    _, data, offsets = next(toxicity.text_slices(pa.array(new)))
    letters, places = toxicity.without_inserted(*toxicity.word_letters(data, offsets))
    scores = machine.probability(toxicity.worst(machine.margins(letters), places, len(new), machine.bias))
    assert (scores >= 0.5).tolist() == [False, True, False, True, True, True, False]


def test_language(docs):
    got = language.score_language(docs, training=F.lit(True)).collect()
    assert len(got) == docs.count() and all(r.n_known == r.n_tokens and r.score < 0 for r in got)


def test_language_looks_up_only_phrase_contexts_seen_again(docs, monkeypatch):
    tables = {}

    def watched(df, purpose):
        tables[purpose] = storage.stored(df, purpose)
        return tables[purpose]

    monkeypatch.setattr(language, "stored", watched)
    language.score_language(docs, F.col("doc_id") != 4)
    seen = tables["scored"].select(F.explode("phrases.before").alias("before")).groupBy("before").count()
    assert seen.filter("count = 1").count() > 0
    known = tables["phrases-known"].join(seen, "before")
    assert known.count() > 0 and known.filter("count = 1").count() == 0


def test_language_without_training_text(docs):
    got = language.score_language(docs, training=F.lit(False)).collect()
    assert len(got) == docs.count() and all((r.n_known, r.train_tokens) == (0, 0) and -np.inf < r.score < 0 for r in got)
    assert language.score_language(docs.limit(0), training=F.lit(True)).count() == 0


def test_language_weights_come_from_all_training_text(spark, monkeypatch):
    learn, decisions = language.Mixer.learn, []

    def watched(mixer, *args):
        learn(mixer, *args)
        decisions.append(mixer.learnt)

    monkeypatch.setattr(language.Mixer, "learn", watched)
    texts = [prose(seed, 20_000) + f" only{seed}" for seed in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    language.score_language(docs, training=F.lit(True))
    words = {word for text in texts for word in text.split()}
    assert decisions == [5 * 20 * 20_002, 8 * sum(len(word) + 1 for word in words)]


def test_common_prefixes():
    random = np.random.default_rng(6)
    data = random.integers(0, 2, 300, dtype=np.uint8) * np.uint8(255)
    order = suffixes.suffix_array(data.astype(np.int64))
    shared = suffixes.common_prefixes(data[:-40], order[order < 260], 13)
    text = data[:-40].tobytes() + bytes(40)
    for before, here in zip(order[order < 260], order[order < 260][1:]):
        same = next((k for k in range(13) if text[before + k] != text[here + k]), 13)
        assert shared[here] == same


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if f.endswith(".data")}
    before = files()
    assert len(storage.stored(spark.range(1000).repartition(7, "id"), "dealt").collect()) == 1000
    wait_until = time.monotonic() + 20  # they are removed in the background
    while files() - before and time.monotonic() < wait_until:
        time.sleep(0.2)
    assert not files() - before
