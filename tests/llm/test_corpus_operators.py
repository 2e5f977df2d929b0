"""Corpus operators against brute force on small tables with nulls, blanks, ties and clashing columns.

All texts, addresses and credentials are made up for these tests.
"""

import base64
import gzip
import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from unfurl.llm import (
    components,
    embedding_duplicates,
    languages,
    line_dedup,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    quality,
    secrets,
    tables,
    vector_search,
)

WORDS = [f"w{i}" for i in range(400)]
COLUMNS = "doc_id long, text string, lang string, source string, gone string, kept string, row string"


def table(spark, texts):
    rows = [(i, x, ("en", "fr", None)[i % 3], f"s{i % 4}", "x", "y", None) for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


def corpus(seed=1):
    rng, texts = random.Random(seed), [None, "", " \n\t ", "One two", "one TWO", "x" * 300_000]
    for _ in range(12):
        base = rng.choices(WORDS, k=60)
        texts += [" ".join(edited(rng, base, n)) for n in (0, 0, 1, 2, 4)]
    return texts


def reachable(nodes, links):
    found = {x: x for x in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(50)] + [(99, 98), (98, 99), (7, 7)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {x.node: x.component for x in found} == {**{i: 0 for i in range(51)}, 98: 98, 99: 98}


def test_near_duplicates_match_brute_force(spark):
    texts = corpus()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    wanted = reachable(range(len(texts)), links)
    got = {x.doc_id: x for x in near_duplicates.near_duplicates(table(spark, texts)).collect()}
    assert {i: x.component_id for i, x in got.items()} == wanted
    assert {i: x.n_shingles for i, x in got.items()} == {i: len(x) for i, x in enumerate(sets)}
    kept = near_duplicates.drop_near_duplicates(spark, table(spark, texts), "")
    assert kept.columns == table(spark, texts).columns
    assert {x.doc_id for x in kept.collect()} == set(wanted.values())


def test_line_dedup_matches_brute_force(spark):
    rng, lines = random.Random(2), []
    for _ in range(25):
        base = rng.choices(WORDS, k=12)
        lines += [" ".join(edited(rng, base, n)) for n in (0, 0, 1, 3)]
    lines += ["a b", "b a", "a", "a", "a c", "", ""]
    rng.shuffle(lines)
    texts = [None, ""] + ["\n".join(lines[i:i + 5]) for i in range(0, len(lines), 5)]
    seen, wanted = [], {}
    for i, text in enumerate(texts):
        left = []
        for line in (text or "").split("\n"):
            words = set(line.split())
            if not words or not any(100 * len(words & x) >= 80 * len(words | x) for x in seen):
                left.append(line)
            if words:
                seen.append(words)
        wanted[i] = None if text is None else "\n".join(left)
    got = line_dedup.dedup_lines(table(spark, texts))
    assert {x.row.doc_id: x.row.text for x in got.collect()} == wanted
    assert line_dedup.remove_repeated_lines(spark, table(spark, texts), "").columns == table(spark, texts).columns


def test_line_dedup_of_many_near_copies(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "PARTNERS", 1)  # so that further passes are needed
    monkeypatch.setattr(line_dedup, "MORE", 2)
    monkeypatch.setattr(line_dedup, "BLOCK", 40)  # so that frequent words are cut
    rng = random.Random(8)
    base = WORDS[:80]
    lines = [" ".join(edited(rng, base, rng.randrange(4, 14))) for _ in range(150)]
    wanted, seen = [], []
    for line in lines:
        words = set(line.split())
        wanted.append("" if any(100 * len(words & x) >= 80 * len(words | x) for x in seen) else line)
        seen.append(words)
    got = {x.row.doc_id: x.row.text for x in line_dedup.dedup_lines(table(spark, lines)).collect()}
    assert [got[i] for i in range(len(lines))] == wanted


def test_line_dedup_of_few_and_of_many_documents(spark, monkeypatch, capsys):
    rng = random.Random(11)
    texts = ["\n".join(" ".join(edited(rng, WORDS[30 * x:30 * x + 30], 2)) for x in rng.choices(range(12), k=4)) for _ in range(40)]
    few = line_dedup.dedup_lines(table(spark, texts))
    few.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "MapInArrow" not in plan
    monkeypatch.setattr(line_dedup, "FEW", 0)
    many = line_dedup.dedup_lines(table(spark, texts))
    assert {tuple(x) for x in few.collect()} == {tuple(x) for x in many.collect()}
    assert few.where("lines_removed > 0").count() > 20


def test_line_dedup_deals_out_frequent_words(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK", 40, raising=False)
    docs = table(spark, [f"a b c d e f g h i {x}" for x in WORDS])
    ranks = np.full(line_dedup.CELLS, 52, np.uint8)  # as of words that occur about 400 times
    index = line_dedup._index(docs, ranks, np.zeros(0), 1000, 80).collect()
    found = [(x.part, word) for x in index for word in line_dedup._unpacked(x.entries)["word"].tolist()]
    assert max(found.count(x) for x in set(found)) < 120


def vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    rows = [x for v in base for x in (v, v, v + rng.normal(size=16) * 0.1, v + rng.normal(size=16) * 0.2)]
    out = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(rows)]
    out += [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [], 1), (904, out[0][1], None),
            (905, [None] * 16, 1)]
    return out, spark.createDataFrame(out, "vec_id long, embedding array<float>, label int")


def test_embedding_duplicates_match_brute_force(spark):
    rows, df = vectors(spark)
    usable = [(i, np.array(v) / np.linalg.norm(v), x) for i, v, x in rows[:160]]
    links = [(a[0], b[0]) for a, b in itertools.combinations(usable, 2) if a[2] == b[2] and a[1] @ b[1] >= 0.93]
    got = {x.vec_id: x for x in embedding_duplicates.embedding_duplicates(df).collect()}
    wanted = reachable([x[0] for x in rows], links)
    wrong = [i for i in wanted if got[i].component_id != wanted[i]]
    assert len(got) == len(rows) and len(wrong) <= 2
    assert 0.97 * 2 * len(links) <= sum(x.n_links for x in got.values()) <= 2 * len(links)


def test_links_of_two_pieces_are_counted_between_them():
    unit, names = np.ones((3, 1)), np.zeros((3, 1), np.int64)
    ids, copies = np.arange(3), np.ones(3, np.int64)

    def gained(pieces, two_pieces):
        return embedding_duplicates.link_bucket(0, ids, copies, np.array(pieces), unit, names, 0.9, two_pieces)[0].tolist()

    assert gained([1, 1, 1], False) == [2, 2, 2]
    assert gained([1, 1, 1], True) == [0, 0, 0]  # counted where the piece is compared with itself
    assert gained([0, 1, 1], True) == [2, 1, 1]


def test_links_of_small_labels_in_a_crowded_bucket(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "PIECE_ROWS", 4)
    rows = [(i, [1.0, i / 1000], i // 2) for i in range(100)]
    got = embedding_duplicates.embedding_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {x.vec_id: x.n_links for x in got} == dict.fromkeys(range(100), 1)


def test_top_products_match_brute_force(spark):
    rows, df = vectors(spark)
    whole = {i: np.floor(64 * np.array(v)) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    got = vector_search.top_inner_products(df, F.col("vec_id") % 20 == 0, 5).collect()
    wanted = {(q, rank + 1, i, int(score)) for q in whole if q % 20 == 0 for rank, (score, i) in enumerate(sorted(
        ((whole[q] @ v, i) for i, v in whole.items() if i != q), key=lambda x: (-x[0], x[1]))[:5])}
    assert {tuple(x) for x in got} == wanted


def test_personal_data_rules(spark):
    texts = [None, "", "😀 a.b@mail.example.com, x@y", "call +1 (222) 555-0100 or 10.0.0.300 and 10.0.0.7",
             "4111 1111 1111 1111 but 4111 1111 1111 1112", "1 " * 20_000, "a" * 200_000, "a@b.co_x@c.com"]
    got = {x.doc_id: [tuple(s) for s in x.base] for x in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert got[0] == got[1] == got[6] == []
    assert got[2] == [("email", 2, 22)]
    assert got[3] == [("phone", 5, 22), ("ip", 41, 49)]
    assert got[4] == [] or got[4][0][0] == "card"
    assert got[7] == [("email", 0, 6), ("email", 6, 14)]


def test_personal_data_in_disguise(spark):
    rng = random.Random(10)  # all addresses and numbers are made up
    texts = [(f"write to jan{i} (at) example (dot) com now", f"call +1 222 555-{rng.randrange(1000, 9999)} now",
              f"order {rng.randrange(10**7, 10**8)} is ready")[i % 3] for i in range(600)]
    got = {x.doc_id: x.spans for x in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert all([x.kind for x in got[i]] == [["email"], ["phone"], []][i % 3] for i in got)
    assert (got[0][0].start, got[0][0].end) == (9, 36)


def test_personal_data_learns_from_all_candidates(spark):
    texts = ["call +1 222 555-0100 now", "order 12345678 is ready"] * 11_000  # the number is made up
    candidates = spark.createDataFrame([(i, 5, float(i % 2), *[i % 2] * len(personal_data.FEATURES)) for i in range(len(texts))],
                                       ["doc_id", "start", "label", *personal_data.FEATURES])
    examples = personal_data._examples(candidates).collect()
    assert len(examples) == 4 and sum(x.weight for x in examples) == len(texts)


def test_secrets_in_nested_layers():
    secret = "password=Abcdefgh12345678"
    packed = base64.b64encode(gzip.compress(secret.encode())).decode()
    twice = base64.b64encode(packed.encode()).decode()
    for hidden in (packed, twice, "password%3DAbcdefgh12345678", r"password\u003dAbcdefgh12345678"):
        text = f"é {hidden} end"
        plain, spans = secrets.find_spans(text)
        assert ("assign", 2, 2 + len(hidden)) in spans and ("assign", 2, 2 + len(hidden)) not in plain
    assert secrets.find_spans("%25" * 50 + "25") == ([], [])
    assert secrets.find_spans("") == ([], [])


@pytest.mark.parametrize("data", [
    "\ufeffpassword=Abcdefgh12345678".encode(), b"\x1b[32mok\x1b[0m password=Abcdefgh12345678\0",
    "password=Abcdefgh12345678".encode("utf-16"), "password=Abcdefgh12345678".encode("utf-16-be"),
    "é password=Abcdefgh12345678".encode("latin-1")])
def test_secrets_in_layers_with_other_characters(data):  # the credentials are made up
    for packed in (data, gzip.compress(data), zlib.compress(data)):
        hidden = base64.b64encode(packed).decode()
        assert ("assign", 2, 2 + len(hidden)) in secrets.find_spans(f"a {hidden} end")[1]


def test_secrets_in_touched_and_wrapped_base64():  # the credentials are made up
    secret = b"password=Abcdefgh12345678"
    for data in (secret, gzip.compress(secret), zlib.compress(secret)):
        for front in ("/api/", "/v1/x/", "id_", "a-"):
            hidden = front + base64.b64encode(data).decode()
            assert ("assign", 2, 2 + len(hidden)) in secrets.find_spans(f"a {hidden} end")[1]
    noise = random.Random(9).randbytes(200)
    wrapped = base64.encodebytes(gzip.compress(noise + b" " + secret)).decode().strip()
    assert ("assign", 2, 2 + len(wrapped)) in secrets.find_spans(f"a\n{wrapped}\nend")[1]
    line = base64.b64encode(secret + b" ").decode()
    assert secrets.find_spans(f"{line}\nNext line")[1] == [("assign", 0, len(line))]


def test_secrets_under_very_many_layers():  # the credentials are made up
    for hidden in (f"password%{'25' * 200_000}3DAbcdefgh12345678", rf"password\u{'005cu' * 100_000}003dAbcdefgh12345678"):
        assert ("assign", 0, len(hidden)) in secrets.find_spans(hidden)[1]


@pytest.mark.parametrize("before", [0, 95, 4000])
def test_secrets_in_pieces_of_unpacked_data(monkeypatch, before):  # the credentials are made up
    monkeypatch.setattr(secrets, "PIECE_BYTES", 100)
    monkeypatch.setattr(secrets, "OVERLAP", 40)
    noise = " ".join(map(str, range(3000)))
    data = zlib.compress(f"{noise[:before]} password=Abcdefgh12345678 {noise}".encode())
    for hidden in (base64.b64encode(data).decode(), "".join(f"%{x:02x}" for x in data)):
        assert ("assign", 2, 2 + len(hidden)) in secrets.find_spans(f"a {hidden} end")[1]


def test_languages_on_held_out_texts(spark):
    rng = random.Random(5)
    make = {"en": "the and of with", "fr": "le est une dans"}
    rows = [(i, " ".join(rng.choices(make[x].split(), k=20)), x) for i in range(200) for x in [("en", "fr")[i % 2]]]
    rows += [(900, None, "en"), (901, "123 !", "fr"), (902, "the", None), (903, "½ ² Ⅷ", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train(docs.where("doc_id % 5 != 0"))
    got = {x.doc_id: x for x in languages.identify(docs, *model).collect()}
    assert got[900].lang_pred == got[901].lang_pred == got[903].lang_pred == "und"
    assert all(got[i].lang_pred == x for i, _, x in rows[:200]) and 0 <= got[0].score <= 1
    assert {x.lang_pred for x in languages.identify(docs, *languages.train(docs.limit(0))).collect()} == {"und"}


def test_packing_round_trip(spark):
    docs = table(spark, [None, "", *(" ".join(WORDS[:n]) for n in range(1, 60, 3)), "long text " * 60])
    placed = packing.pack_documents(docs, capacity=64)
    sequences = {x.sequence_id: x.ids for x in packing.packed_tokens(docs, placed, capacity=64).collect()}
    rows = placed.collect()
    assert sum(map(len, sequences.values())) == sum(x.length for x in rows) and max(map(len, sequences.values())) <= 64
    for x in rows:
        ids = np.array(sequences[x.sequence_id][x.offset:x.offset + x.length], "<u4")
        assert zlib.crc32(ids.tobytes()) == x.ids_crc32
    assert len(sequences) <= 1.1 * sum(x.length for x in rows) / 64 + 1


def test_stored_texts_reach_python_in_small_batches(spark):
    before = spark.conf.get(tables.BATCH_SETTING)
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("text "), 2000).alias("text"))

    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    sizes = [x.size for x in tables.stored(texts.mapInArrow(measure, "size long"), "sizes").collect()]
    assert sum(sizes) > 40e6 and max(sizes) < 1.1 * tables.BATCH_BYTES
    assert spark.conf.get(tables.BATCH_SETTING) == before


def test_mix_sends_its_chances_without_python(spark, capsys):
    mixing.mix_documents(table(spark, [" ".join(WORDS[:20])] * 9)).explain()
    assert "ExistingRDD" not in capsys.readouterr().out


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    docs = table(spark, [None, "", *(" ".join(rng.choices(WORDS, k=30)) for _ in range(400))])
    got = mixing.mix_documents(docs, kept=0.5).toPandas()
    assert len(got) == 402 and got.probability.between(0, 1).all()
    expected = (got.probability * got.tokens).groupby(got.lang).sum()
    shares = got.groupby("lang").tokens.sum() ** mixing.FLATTENING
    assert np.allclose(expected / expected.sum(), shares / shares.sum(), atol=0.02)
    assert mixing.sample_mix(spark, docs, "").columns == docs.columns


def test_topics_are_fitted_to_all_documents(spark):
    docs = table(spark, [" ".join(WORDS[:20] if i % 100 else WORDS[200 + i % 7:230]) for i in range(4000)])
    profiled = mixing.profiles(docs).cache()
    centres = mixing.fit_topics(profiled)
    sums = mixing._topic_sums(profiled, centres)
    rare = sum(np.sqrt(1 / (30 - i % 7)) * (30 - i % 7) for i in range(0, 4000, 100))
    assert np.isclose(sums.sum(), 3960 * np.sqrt(20) + rare, rtol=0.02)
    filled = np.linalg.norm(sums, axis=1) > 0
    assert np.allclose(sums[filled] / np.linalg.norm(sums[filled], axis=1, keepdims=True), centres[filled], atol=1e-3)


def test_mix_rakes_every_source(spark):
    docs = table(spark, [" ".join(WORDS[:20 + i % 7]) for i in range(500)])
    docs = docs.withColumn("source", F.format_string("s%03d", "doc_id"))
    targets = {"source": {f"s{i:03}": 0.004 * (i % 2) for i in range(500)}}
    got = mixing.mix_documents(docs, targets, kept=0.3).toPandas()
    assert got.source.nunique() == 500
    expected = (got.probability * got.tokens).groupby(got.doc_id % 2).agg(["min", "max"])
    assert expected.loc[0, "max"] == 0 and np.allclose(expected.loc[1], 0.3 * 0.004 * got.tokens.sum())


def test_mix_keeps_a_missing_source_apart(spark):
    docs = table(spark, [" ".join(WORDS[:20]) for _ in range(300)])
    docs = docs.withColumn("source", F.expr("case doc_id % 3 when 0 then '(none)' when 1 then 'a' end"))
    got = mixing.mix_documents(docs, {"source": {"(none)": 0.2, "a": 0.3, None: 0.5}}, kept=0.4).toPandas()
    assert len(got) == 300 and got.source.isna().sum() == 100
    expected = (got.probability * got.tokens).groupby(got.doc_id % 3).sum() / got.tokens.sum()
    assert np.allclose(expected, [0.4 * 0.2, 0.4 * 0.3, 0.4 * 0.5], rtol=0.02)


def test_quality_keeps_good_documents(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choices(WORDS[:200] if i % 4 else ["junk", "spam", "|"], k=50)) for i in range(800)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 800, 1)] + [(5000, None, None)],
                                   "doc_id long, quality int, toxic int")
    kept = {x.doc_id for x in quality.fit_sampler(docs, labels)[0].keep(docs).collect()}
    assert sum(i in kept for i in range(800) if i % 4) > 500 and not any(i in kept for i in range(0, 800, 4))


@pytest.mark.parametrize("job", [near_duplicates.near_duplicates, packing.pack_documents, secrets.find_secrets,
                                 personal_data.find_personal_data, mixing.mix_documents, line_dedup.dedup_lines])
def test_empty_table(spark, job):
    assert job(table(spark, ["a"]).limit(0)).count() == 0
