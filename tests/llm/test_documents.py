"""Operators on documents against direct calculations, with nulls, blanks, repeats and clashing columns."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from reelsight.llm import language_id, mixing, packing, quality_classifier, quality_rules, resharding, simhash, token_counts
from reelsight.llm.pieces import endings, read_pieces
from reelsight.llm.storage import stored

TOKENIZERS = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id long, text string, source string, lang string, score string, slot string, sequence_id string"


def odd_texts():
    """Texts made up for the tests, the awkward ones first."""
    draw = random.Random(5)
    words = ["the", "cat", "Sat", "on", "über", "l'été", "x***", "12,5", "日本語"]
    plain = [" ".join(draw.choices(words, k=draw.randint(1, 90))) for _ in range(40)]
    return [None, "", " \n\t ", "one", "One", "same same same same", *plain, *plain[:5], "word " * 9000, "a" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "en", "x", "y", "z") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, (None, "no id", "s0", None, None, None, None), rows[9]], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_resharding_is_even_and_gapless(docs, empty):
    found = resharding.reshard(docs, F.pmod("doc_id", F.lit(5)), 4).withColumn("size", resharding.document_size()).toPandas()
    assert len(found) == docs.count()
    for _, shard in found.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    rest = found[found["size"] < 20_000].groupby("shard")["size"].sum()
    assert found.groupby("shard")["size"].sum().max() <= max(found["size"].max(), found["size"].sum() / 4 + rest.max())
    assert resharding.reshard(empty, F.lit(0), 4).count() == 0


def test_transfers_move_the_fewest_bytes():
    draw = random.Random(1)
    for _ in range(50):
        held = [draw.randint(0, 30) for _ in range(4)]
        capacity = resharding.even_capacities(sum(held), 6)
        flow = resharding.transfers(held, capacity)
        assert [sum(n for (i, _), n in flow.items() if i == k) for k in range(4)] == held
        assert [sum(n for (_, j), n in flow.items() if j == k) for k in range(6)] == capacity
        stay = sum(min(h, c) for h, c in zip(held, capacity))
        assert sum(n for (i, j), n in flow.items() if i == j) == stay


def test_transfers_reroute_for_other_costs():
    price = [[1, 5], [2, 9]]
    flow = resharding.transfers([3, 3], [3, 3], lambda i, j: price[i][j])
    assert flow == {(0, 1): 3, (1, 0): 3}


def best_cut(word, costs):
    best = [0] + [None] * len(word)
    for end in range(1, len(word) + 1):
        ways = [best[start] + costs[word[start:end]] for start in range(max(0, end - 20), end) if word[start:end] in costs]
        best[end] = min(ways)
    return best[-1] & ((1 << 20) - 1)


def test_token_counts_equal_a_plain_dynamic_program(docs, empty):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    pieces = read_pieces(path)
    cost = token_counts.piece_costs(len(pieces))
    costs = {p: int(c) for p, c in zip(pieces, cost)}
    found = token_counts.token_counts(docs, path).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for row in found:
        words = (texts[row["doc_id"]] or "").split()
        letters = {c: int(cost[-len(c.encode())]) for c in set("".join(words)) if c not in costs}
        assert row["n_words"] == len(words)
        cuts = {w: best_cut("▁" + w, costs | letters) for w in set(words)}
        assert row["n_tokens"] == sum(cuts[w] for w in words)
    assert token_counts.token_counts(empty, path).count() == 0


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = f"{TOKENIZERS}/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    found = packing.pack(packing.token_pieces(docs, path)).toPandas()
    for doc_id, text in enumerate(odd_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = found[found.doc_id == doc_id].drop_duplicates("piece").sort_values("piece")
        assert own.length.sum() == len(ids)
        assert list(own.ids_crc32) == [zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)]
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def fewest_bins(sizes, capacity):
    def fits(left, rooms):
        if not left:
            return True
        for room in {r for r in rooms if r >= left[0]}:
            after = list(rooms)
            after[after.index(room)] -= left[0]
            if fits(left[1:], after):
                return True
        return False

    return next(n for n in range(len(sizes) + 1) if fits(sorted(sizes, reverse=True), [capacity] * n))


def test_dominance_reduction_keeps_the_optimum():
    draw = random.Random(2)
    for _ in range(300):
        capacity = draw.randint(5, 20)
        sizes = [draw.randint(1, capacity) for _ in range(draw.randint(1, 9))]
        counts = {s: sizes.count(s) for s in sizes}
        keys, fixed = sorted(counts), None
        fixed = packing._dominating(keys[-1], counts, keys, capacity)
        if fixed:
            rest = sizes.copy()
            for size, n in fixed:
                for _ in range(n):
                    rest.remove(size)
            assert 1 + fewest_bins(rest, capacity) == fewest_bins(sizes, capacity), (sizes, capacity, fixed)
        plan = packing.plan_bins(counts, capacity)
        assert sorted(s for bins, held in plan for s, n in held for _ in range(bins * n)) == sorted(sizes)
        assert all(sum(s * n for s, n in held) <= capacity for _, held in plan)


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(len(words) - 2, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_all_pairs(docs, empty):
    found = simhash.near_duplicates(docs).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    marks = [r["fingerprint"] % (1 << 64) for r in found]
    assert marks == [plain_fingerprint(texts[r["doc_id"]]) for r in found]
    assert [r["component_id"] for r in found] == smallest_ids(marks, [r["doc_id"] for r in found])
    assert simhash.near_duplicates(empty).count() == 0


def smallest_ids(marks, ids):
    group = list(range(len(marks)))
    for i in range(len(marks)):
        for j in range(i):
            if (marks[i] ^ marks[j]).bit_count() <= 3 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return [min((k for k, h in zip(ids, group) if h == g and k is not None), default=None) for g in group]


def test_fingerprint_links_in_crowded_cells(spark, monkeypatch):
    """Fingerprints made up around a few centres, so that cells are large and get cut."""
    monkeypatch.setattr("reelsight.llm.cells.CELL_ROWS", 40)
    draw = random.Random(3)
    centres = [draw.getrandbits(64) for _ in range(3)]
    marks = sorted({c ^ sum(1 << b for b in draw.sample(range(10), draw.randint(0, 6))) for c in centres for _ in range(150)}
                   | {draw.getrandbits(64) for _ in range(100)})
    signed = [m - (1 << 64) if m >> 63 else m for m in marks]
    links = simhash.fingerprint_links(spark.createDataFrame([(m,) for m in signed], "fingerprint long"))
    root = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    expected = smallest_ids(marks, signed)
    assert [root.get(m, m) for m in signed] == expected


def test_quality_classifier_tells_made_up_junk_from_prose(spark, docs, empty):
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    text = lambda good: " ".join(word() + ("" if good else draw.choice(["***", "$$$"])) for _ in range(60))
    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality_classifier.train(table, table.select("doc_id", "quality"), F.col("doc_id") < 400)
    held = quality_classifier.score(table.where("doc_id >= 400"), weights).toPandas()
    assert ((held.score >= 0.7) == (held.quality == 1)).mean() > 0.98
    scored = quality_classifier.score(docs, weights).toPandas()
    assert len(scored) == docs.count() and scored.score.between(0, 1).all()
    assert (scored[scored.doc_id < 3].score == 0).all()
    assert not quality_classifier.train(empty, table.select("doc_id", "quality")).any()


def test_mix_stays_within_one_block_of_its_targets(spark, docs, empty):
    shares = {"a": 7, "b": 2, "c": 1}
    rows = [(i, "x" * 99, s) for s, n in (("a", 3000), ("b", 3000), ("c", 500)) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(table, spark.createDataFrame(list(shares.items()), "source string, share int"), block_bytes=1000).toPandas()
    assert len(found) == len(rows)
    schedule = found.drop_duplicates("slot").set_index("slot").source
    assert found.groupby("slot").source.nunique().max() == 1
    # While all three last, each keeps to its share of 10 slots.
    until = min(found[found.source == s].slot.max() for s in shares) // 10 * 10
    for source, share in shares.items():
        served = np.cumsum([schedule.get(t, source) == source for t in range(until)])
        missing = sum(t not in schedule.index for t in range(until))
        assert np.abs(served - share / 10 * np.arange(1, until + 1)).max() < 1 + missing
    placed = mixing.mix(docs, mixing.tempered_shares(docs))
    assert placed.count() == docs.count() == mixing.in_mixed_order(placed).count()
    assert mixing.in_mixed_order(mixing.mix(empty, mixing.tempered_shares(empty))).count() == 0


def test_small_sources_follow_their_targets_too(spark):
    # 20 made-up sources, one of which holds a third of the bytes.
    rows = [(i, "x" * 99, f"s{0 if i % 3 == 0 else 1 + i % 19}") for i in range(30_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shares = {r.source: r.share for r in mixing.tempered_shares(table).collect()}
    found = mixing.mix(table, mixing.tempered_shares(table)).toPandas()
    until = found.groupby("source").slot.max().min()
    served = found[found.slot <= until].source.value_counts(normalize=True)
    for source, share in shares.items():
        assert abs(served[source] - share / sum(shares.values())) < 0.015


def test_a_mix_of_many_sources(spark):
    # Made-up sources of very different sizes, mixed by equal shares.
    table = spark.range(30_000).selectExpr("id AS doc_id", "repeat('x', 50) AS text", "cast(800 * pow(id / 30000, 3) AS int) AS source")
    found = mixing.mix(table, spark.createDataFrame([], "source int, share int")).toPandas()
    assert len(found) == 30_000 and found.groupby("slot").source.nunique().max() == 1
    # In every frame in which all sources last, each has one slot.
    frames = int(found.groupby("source").slot.max().min() // 800)
    early = found[found.slot < 800 * frames].drop_duplicates("slot")
    assert frames and early.groupby([early.slot // 800, "source"]).size().max() == 1


def test_sources_of_equal_share_keep_to_their_targets(spark):
    shares = {**{f"a{i}": 3 for i in range(5)}, **{f"b{i}": 2 for i in range(4)}, "c": 7, None: 1}
    rows = [(source, share, 1) for source, share in shares.items()]
    turns = sorted(mixing._schedule(spark.createDataFrame(rows, "source string, share int, frames long")).collect(), key=lambda r: r.slot)
    total = sum(shares.values())
    assert [r.slot for r in turns] == list(range(total))
    for source, share in shares.items():
        assert [r.turn for r in turns if r.source == source] == list(range(share))
        served = np.cumsum([r.source == source for r in turns])
        assert np.abs(served - share / total * np.arange(1, total + 1)).max() < 1


def test_other_partitions_give_the_same_result(spark, docs):
    label = F.when(F.length("text") > 50, 1).otherwise(0).alias("quality")
    known = docs.select("doc_id", label)
    first, second = (quality_classifier.train(docs.repartition(n), known.repartition(n)) for n in (2, 7))
    assert first.any() and (first == second).all()
    pieces = packing.token_pieces(docs, f"{TOKENIZERS}/word_bpe_49k.json")
    packed = [sorted(map(str, packing.pack(pieces.repartition(n)).collect())) for n in (2, 7)]
    assert packed[0] == packed[1]


def test_sequences_follow_the_mix(spark, monkeypatch):
    monkeypatch.setattr(packing, "RANK_ROWS", 700)
    draw = random.Random(3)
    # Made-up texts, a tenth of them from a source that the mix serves first.
    rows = [(i, "word " * (10 * draw.randint(5, 90)), "rare" if i % 10 == 0 else "common") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = stored(corpus_pipeline.mix_sources(spark, table, ""), "mixed")
    found = corpus_pipeline.pack_sequences(spark, mixed, "").join(table, "doc_id").toPandas()
    plain = packing.pack(packing.token_pieces(table, f"{TOKENIZERS}/word_bpe_49k.json")).toPandas()
    count = found.sequence_id.nunique()
    assert count == plain.sequence_id.nunique() == found.sequence_id.max() + 1 and len(found) == len(plain)
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
    # By the square root of the sizes, the rare source has a quarter of the mix until it runs out at 0.4.
    early = found[found.sequence_id < 0.3 * count]
    assert abs(early[early.source == "rare"].length.sum() / early.length.sum() - 0.25) < 0.03


def plain_measures(text):
    words = [w for w in (text or "").encode().split()]
    lines = [s for s in (text or "").encode().split(b"\n") if s.split()]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(again))


def test_quality_ledger_equals_plain_measures(spark, docs, empty):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    texts = [t for t in odd_texts() if len(t or "") < 6000] + ["a b\na b\n\na b \n c", "| a | b c d b c d"]
    measured = quality_rules.measure(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert tuple(measured[n][i] for n in names) == plain_measures(text), text
    rows = quality_rules.ledger(docs)
    assert rows.where("doc_id < 6 AND failed_rules & 1 = 1").count() == 6
    kept = rows.where(quality_rules.passes("v2")).count()
    lost = {r["rule"]: r for r in quality_rules.ablations(rows, "v2").collect()}
    for rule in quality_rules.POLICIES["v2"]:
        bit = 1 << list(quality_rules.RULES).index(rule)
        without = rows.where(F.col("failed_rules").bitwiseAND(F.lit(quality_rules.mask("v2") & ~bit)) == 0).count()
        assert without - kept == lost[rule]["only_this"]
    assert quality_rules.ledger(empty).count() == 0


def test_language_scores_sum_over_all_segmentations():
    pieces = ["a", "b", "ab", "ba", "aba"]
    chances = np.random.default_rng(0).random((len(pieces) + 4, 2))
    number = {p: i for i, p in enumerate(pieces)}

    def total(word, language):
        if not word:
            return 1.0
        ways = [(p, number[p]) for p in pieces if word.startswith(p)] or [(word[0], -len(word[0].encode()))]
        return sum(chances[n, language] * total(word[len(p):], language) for p, n in ways)

    words = ["abab", "a", "baéb", "ababab", "é", "ab" * 13]
    found = language_id.word_scores(words, endings(pieces), chances)
    assert np.allclose(found, [[np.log(total(w, k)) for k in (0, 1)] for w in words])


def test_language_of_held_out_texts(spark, data_root, docs, empty):
    path = f"{TOKENIZERS}/piece_bpe_32k.model"
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.train(table, path, F.col("doc_id") % 2 == 0)
    held = language_id.identify(table.where("doc_id % 2 = 1"), model).toPandas()
    assert (held.lang == held.lang_pred).mean() > 0.98 and held.score.between(0, 1).all()
    odd = language_id.identify(docs, model).toPandas()
    assert len(odd) == docs.count() and set(odd[odd.doc_id < 3].lang_pred) == {"und"}
    assert set(language_id.identify(docs, language_id.train(empty, path)).toPandas().lang_pred) == {"und"}


def test_long_runs_of_letters_are_scored_as_a_whole():
    pieces = ["a", "b", "ab"]
    chances = np.full((7, 1), 0.1)
    found = language_id.word_scores(["ab" * 50, "ab" * 5000], endings(pieces), chances)
    # Each ab is one piece or two: 0.1 + 0.01.
    assert np.allclose(found[:, 0], [50 * np.log(0.11), 5000 * np.log(0.11)])


def test_a_rare_language_is_learned_from_a_large_corpus(spark):
    rows = [(i, "the cat and the dog %d" % i if i % 400 else "el gato y el perro %d" % i, "xx" if i % 400 else "yy") for i in range(4000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(table, f"{TOKENIZERS}/piece_bpe_32k.model", texts=20)
    assert model.languages == ["xx", "yy"]
    found = language_id.identify(table, model).toPandas()
    assert (found.lang == found.lang_pred).all()


def test_token_counts_of_very_long_words():
    pieces = read_pieces(f"{TOKENIZERS}/piece_bpe_32k.model")
    ways, costs = endings(pieces), token_counts.piece_costs(len(pieces))
    words = ["thethethecat", "é日本x", "a" * 300, "internationalisation"]
    expected = token_counts.count_tokens(words, ways, costs)
    assert [token_counts.count_long("▁" + w, ways, costs) for w in words] == list(expected)
    # A character without a piece takes a token for each of its four bytes.
    mark = token_counts.count_tokens([""], ways, costs)[0]
    assert list(token_counts.count_tokens(["\U00012000" * 500_000, "the"], ways, costs)) == [2_000_000 + mark, token_counts.count_tokens(["the"], ways, costs)[0]]
