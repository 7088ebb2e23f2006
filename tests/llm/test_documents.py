"""Document jobs against plain versions of the same rules, on small made-up texts."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablecraft.llm import exact_dedup, mixing, packing, personal_data, quality, simhash, token_counts, toxicity
from tablecraft.llm.tokens import ByteLevelEncoder, read_definition, single_threaded

COLUMNS = "doc_id long, text string, lang string, source string, id string, row int, label double, digest string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
BASE = " ".join(WORDS * 12)
TEXTS = [
    BASE, BASE, BASE.replace(" ", "\n"), BASE + " ", BASE + " end", BASE.replace("mu", "MU"), None, "", " \t\n", "one", "one two three",
    "x" * 50_000, " ".join(f"w{i}" for i in range(9_000)), "a  b   c ", "Größe naïve ² ½ 一二三 🙂", "it's <|endoftext|> here", "A\x1cB \x85C", "one",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a repeated row, null sources, and columns named like those inside the jobs."""
    rows = [(i, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", "x", 1, 0.5, "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], COLUMNS).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def definition(name):
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], name))


def texts_by_id():
    return {i: t or "" for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("digest", [exact_dedup.text_digest, lambda text: F.substring(text, 1, 1)])
def test_exact_duplicates(docs, nothing, digest):
    """The second digest is the first letter only, so most groups must be told apart by their texts."""
    groups = {}
    for i, t in [*texts_by_id().items(), (4, TEXTS[4])]:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t), []).append((-len(t), i))
    want = sorted((i, min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g)
    assert sorted(map(tuple, exact_dedup.exact_duplicates(docs, digest=digest).collect())) == want
    assert exact_dedup.exact_duplicates(nothing, digest=digest).count() == 0


def test_simhash_groups(docs, nothing):
    rows = simhash.simhash_groups(docs).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert len(rows) == len(TEXTS) + 1 and all(prints[i] == simhash.fingerprint(t) for i, t in texts_by_id().items())
    roots = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    roots[a] = roots[b] = min(roots[a], roots[b])
    assert {r.doc_id: r.component_id for r in rows} == roots
    assert simhash.simhash_groups(nothing).count() == 0


def test_simhash_keys_lose_no_link(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 7), replace=False)) for _ in range(300)]
    prints = sorted({int(c) for c in centres} | {int(centres[i % 60]) ^ f for i, f in enumerate(flips)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    found = simhash.similar_prints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4}
    assert want and {tuple(r) for r in found} == want


def test_simhash_keys_are_rare_among_unrelated_prints():
    """Few unrelated fingerprints share a key, also where one segment is the same in all of them."""
    prints = np.random.default_rng(6).integers(0, 1 << 63, 3000, dtype=np.uint64) & np.uint64((1 << 46) - 1)
    keys, places, looks = simhash.segment_keys(prints)
    offered = dict(zip(*np.unique(keys[~looks], return_counts=True), strict=True))
    compared = sum(offered.get(k, 0) for k in keys[looks].tolist())
    assert compared < 3000 * 3000 / 30


def test_fingerprint_hash_is_the_standard_one(spark):
    row = spark.createDataFrame([("ab cd ef gh",)], "t string").select(F.xxhash64("t")).first()[0]
    assert simhash.fingerprint("Ab  cd\tEF gh") == row % (1 << 64)


def test_source_mix(spark, nothing):
    # Made-up sources: the third has too few words for its weight.
    sizes = {"a": 400, "b": 300, "c": 5, None: 200}
    rows = [(f"{s}{i}", " ".join("w" * (1 + i % 9)), s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(i, *r[1:]) for i, r in enumerate(rows)], "doc_id long, text string, source string")
    result = mixing.mix_sources(docs, weights=(1, 1, 50)).toPandas()
    assert (result["taken"] <= 3 * result["size"]).all() and (result["taken"] == result["copies"] * result["size"]).all()
    totals = result.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert totals["target"].sum() == pytest.approx(result["size"].sum()) and (totals["target"] <= 3 * totals.index + 1e-6).all()
    assert (abs(totals["taken"] - totals["target"]) <= 5).all()
    again = mixing.mix_sources(docs.repartition(7), weights=(1, 1, 50)).toPandas()
    assert again.sort_values("doc_id")["taken"].tolist() == result.sort_values("doc_id")["taken"].tolist()
    assert mixing.mix_sources(nothing).count() == 0


def test_drawn_mix_takes_the_planned_words_where_ids_are_shared(spark):
    rows = [(None if i % 3 == 0 else i % 50, " ".join("w" * (1 + i % 9)), f"s{i % 4}", i, 1) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, number int, copies int")
    planned = mixing.mix_sources(docs, id_column="number").agg(F.sum("taken")).first()[0]
    drawn = mixing.draw_mix(spark, docs, "")
    assert drawn.columns == docs.columns
    assert drawn.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == pytest.approx(planned, abs=40)
    assert drawn.groupBy("number").count().agg(F.max("count")).first()[0] <= 3
    assert mixing.draw_mix(spark, docs.limit(0), "").count() == 0


def test_packing_round_trip(docs, nothing):
    spec = definition("byte_bpe_50k.json")
    plain = single_threaded(spec)
    packed = packing.pack_pieces(packing.token_pieces(docs, spec)).toPandas()
    for i, text in texts_by_id().items():
        own = packed[packed["doc_id"] == i].drop_duplicates("piece").sort_values("piece")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*plain.encode(text, add_special_tokens=False).ids, 0]
        assert own["start"].tolist() == [0, *np.cumsum(own["length"])[:-1]] and (own["length"][1:] == 2048).all()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *np.cumsum(sequence["length"])[:-1]] and sequence["length"].sum() <= 2048
    assert packing.pack_pieces(packing.token_pieces(nothing, spec)).count() == 0


def test_small_tables_are_packed_as_one(spark):
    lengths = np.random.default_rng(9).integers(1, 101, 3000)
    packed = packing.pack_pieces(spark.createDataFrame([(int(n),) for n in lengths], "length long").repartition(5), 100)
    bins, _ = packing.best_fit_decreasing(lengths, 100)
    assert packed.count() == 3000 and packed.select("sequence_id").distinct().count() <= bins.max() + 1


def test_bounds_never_exceed_a_packing():
    rng = np.random.default_rng(3)
    for top in (20, 60, 100):
        lengths = rng.integers(1, top + 1, 200)
        bins, offsets = packing.best_fit_decreasing(lengths, 100)
        assert np.bincount(bins, weights=lengths).max() <= 100
        assert -(-lengths.sum() // 100) <= packing.fewest_bins(lengths, 100) <= bins.max() + 1
    assert packing.fewest_bins(np.array([60] * 7), 100) == 7


def test_token_counts(docs, nothing):
    spec = definition("word_bpe_49k.json")
    plain = single_threaded(spec)
    want = sorted((i, len(t.encode()), len(plain.encode(t, add_special_tokens=False).ids)) for i, t in [*texts_by_id().items(), (4, TEXTS[4])])
    for frequent in (0, 5):
        rows = token_counts.count_tokens(docs, spec, most_frequent=frequent).collect()
        assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == want and all(r.over_limit == (r.n_tokens > 2048) for r in rows)
    assert token_counts.count_tokens(nothing, spec).count() == 0


def test_byte_level_encoder_on_blanks():
    encoder = ByteLevelEncoder(definition("byte_bpe_50k.json"))
    for text in [" a", "a ", "a \n b", "\r\n a\r\nb", "a\x1cb", "a\xa0\xa0b", "don't 's", "\n\n"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.whole.encode(text, add_special_tokens=False).ids


# Made-up identifiers, some of them disguised.
DISGUISED = {
    "write jane dot doe at example dot com now": ("email", "jane dot doe at example dot com"),
    "jane [at] example [dot] com": ("email", "jane [at] example [dot] com"),
    "j\u0430ne@ex\u0430mple.com": ("email", "j\u0430ne@ex\u0430mple.com"),
    "call plus one five five five one two three four five six seven": ("phone", "plus one five five five one two three four five six seven"),
    "host 10[.]0[.]0[.]1": ("ip", "10[.]0[.]0[.]1"),
    "card four one one one one one one one one one one one one one one one.": ("card", "four one one one one one one one one one one one one one one one"),
}


def test_personal_data(spark, nothing):
    plain = "a@b.c, 1.2.3.4, 300.1.1.1, 4111 1111 1111 1111, +1 (555) 555-0100; look at home. Then one two"
    rows = [(i, t) for i, t in enumerate([*DISGUISED, plain, None, "9" * 100_000, "a" * 100_000])]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, want in enumerate(DISGUISED.values()):
        assert [(s.kind, rows[i][1][s.start: s.end]) for s in found[i].every] == [want] and not found[i].plain
    open_ones = [(s.kind, plain[s.start: s.end]) for s in found[len(DISGUISED)].every]
    assert open_ones == [("email", "a@b.c"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    assert not any(found[i].every for i in range(len(DISGUISED) + 1, len(rows)))
    assert personal_data.find_personal_data(nothing).count() == 0


@pytest.mark.parametrize(("text", "piece"), [
    ("j\u0430ne@example.com", "ne@example.com"),
    ("ja\u200bne@example.com", "ne@example.com"),
    ("jane dot doe@example.com", "doe@example.com"),
    ("+1 555 123 45 six seven \u2013", "+1 555 123 45"),
])
def test_disguised_identifier_around_an_open_piece(text, piece):
    """Made-up identifiers, of which one piece reads as an identifier of its own."""
    plain = personal_data.plain_identifiers(text)
    assert [text[a:b] for _, a, b in plain] == [piece]
    assert [(kind, text[a:b]) for kind, a, b in personal_data.disguised_identifiers(text, plain)] == [(plain[0][0], text.removesuffix(" \u2013"))]


@pytest.mark.parametrize("text", [
    "jane(at)example.com", "jane at example dot com", "jane_at_example_dot_com", "jane-at-example-dot-com", "jane @ example.com", "jane@ example.com",
    "jane arroba example punto com", "jane at example punkt de", "jane [arobase] example [point] fr", "jane arobase example.fr",
    "jane@example[.]com", "jane@example dot com", "jane@example point com", "jane@example . com", "jane@example_dot_com", "jane@example-dot-com",
    "192 . 168 . 0 . 1", "192 point 168 point 0 point 1", "plus 1 555 123 4567", "plus one@example.com", "+1 555 123 45 six seven",
    "10.zero.0.1", "10.0.0.One", "Zero.0.0.1", "1O1.0.0.1", "10.0.0.1l1", "+1 555 123 \u017fix \u017feven",
])
def test_each_disguise_is_found_without_other_signs(text):
    """Made-up identifiers, each behind one kind of disguise only."""
    plain = personal_data.plain_identifiers(text)
    found = personal_data.disguised_identifiers(text, plain)
    assert found and found[-1][2] == len(text)
    assert found == personal_data.disguised_identifiers(text + " \u2013", plain)


def test_toxicity_and_quality_on_held_out_rows(spark, docs, nothing):
    # Made-up words: "grumf" and its endings insult; menus of bars are of low quality.
    rng = np.random.default_rng(11)
    rows, labels = [], []
    for i in range(900):
        words, toxic, good = rng.choice(WORDS, 60).tolist(), int(i % 5 == 0), int(i % 3 != 0)
        for _ in range(3 * toxic):
            words[rng.integers(60)] = "grumf" + rng.choice(["a", "os", "en"])
        rows.append((i, (" " if good else " | ").join(words), "en", f"s{i % 4}"))
        labels.append((i, good, toxic))
    corpus = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    truth = {i: (good, toxic) for i, good, toxic in labels}
    scored = toxicity.score_toxicity(corpus, known).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) and r.predicted == truth[r.doc_id][1] for r in scored)
    assert all(r.kept == bool(truth[r.doc_id][0]) for r in quality.score_quality(corpus, known).collect())
    for job in (toxicity.score_toxicity, quality.score_quality):
        assert job(docs, known).count() == len(TEXTS) + 1
        assert job(nothing, known).count() == 0 and job(docs, known.limit(0)).count() == len(TEXTS) + 1


def test_threats_negation_and_reported_speech():
    """Made-up insult; each changed clause must weigh less, or as much, as the plain one."""
    grammar = toxicity.ClauseGrammar({"grumf$": 4.0})
    plain = grammar.evidence("you are a grumf")[0]
    for text in ("you aren't a grumf", "you won't be a grumf", "tu es pas un grumf", "tu no eres grumf", "he said you are a grumf", "he said: you are a grumf", 'he said: "you are a grumf"'):
        assert 0 < grammar.evidence(text)[0] < plain, text
    assert grammar.evidence("fact: you are a grumf")[0] == plain
    assert all(grammar.evidence(f"he {threat} you")[0] > 0 for threat in ("kills", "killing", "schlägt", "frappe"))


def test_site_level_helps_where_texts_say_little(spark):
    """Made-up sites that are good or bad as a whole, with texts that show it only a little."""
    rng = np.random.default_rng(12)
    rows, labels = [], []
    for i in range(3000):
        good = int(i % 30 % 2)
        words = [w + (" |" if rng.random() < (0.10 if good else 0.16) else "") for w in rng.choice(WORDS, 40)]
        rows.append((i, " ".join(words), "en", f"s{i % 30}"))
        labels.append((i, good, 0))
    corpus, known = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    held = [r for r in quality.score_quality(corpus, known).collect() if r.held_out]
    alone, both = (np.mean([(r[score] >= 0.5) == bool(labels[r.doc_id][1]) for r in held]) for score in ("text_score", "score"))
    assert both > alone + 0.05


def test_filters_judge_each_row(spark, tmp_path):
    """Rows that share an id, or have none: made-up clean and toxic texts, a row loaded twice, and copies."""
    learned = [(i, f"you are a {'stupid gronk' if i % 2 else 'kind friend'} and number {i}.", i % 2) for i in range(300)]
    spark.createDataFrame([(i, label) for i, _, label in learned], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean, toxic = "you are a kind friend and number one.", "you are a stupid gronk, a gronk, you gronk."
    mixed = spark.createDataFrame([*((i, t) for i, t, _ in learned), (None, clean), (None, toxic)], "doc_id long, text string")
    assert [r.text for r in toxicity.drop_toxic(spark, mixed, str(tmp_path)).where("doc_id IS NULL").collect()] == [clean]

    rows = [(7, BASE), (7, BASE), (5, BASE), (9, BASE + " "), (9, BASE + " "), (None, "one"), (None, "one"), (None, "two"), (5, "three")]
    copies = spark.createDataFrame(rows, "doc_id long, text string")
    kept = exact_dedup.drop_copies(spark, copies, "")
    assert kept.columns == copies.columns
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, [(9, BASE + " "), (None, "one"), (None, "two"), (5, "three")]))
    similar = simhash.drop_similar(spark, copies, "")
    assert sorted(map(str, ((r.doc_id, r.text) for r in similar.collect()))) == sorted(map(str, [(5, BASE), (None, "one"), (None, "two"), (5, "three")]))
