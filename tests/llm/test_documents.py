"""Operations on documents against brute-force versions, and odd tables."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rougegate.llm import (components, mixing, packing, personal_data, quality_rules, secret_scan,
                           simhash, suffix_array, suffix_dedup, text, window_dedup)
from tests.llm import plain


def by_id(df, *columns) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def test_personal_data(documents, docs):
    found = by_id(personal_data.find_personal_data(documents), "spans")
    for doc, body in docs:
        want = [(kind, *span) for kind, spans in plain.personal_data(body).items() for span in spans]
        assert [tuple(s) for s in found[doc][0] if s.kind in personal_data.KINDS[:4]] == want


def test_cued_kinds():
    """Logins and account numbers are made up."""
    body = "IBAN: GB82 WEST 1234 5698 7654 32, account no. 12345678 at ftp://me:pw@host/"
    extra = [s for s in personal_data.find_spans(body) if s[0] in ("login", "iban", "account")]
    assert [(k, body[a:b]) for k, a, b in extra] == [
        ("login", "me:pw"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("account", "12345678")]


@pytest.mark.parametrize("number, after", [
    ("DE89 3704 0044 0532 0130 00", " BIC: COBADEFFXXX"), ("DE89370400440532013000", " BIC COBADEFFXXX"),
    ("GB82 WEST 1234 5698 7654 32", " 2024 USD"), ("NO93 8601 1117 947", " BIC"),
    ("DE89370400440532013000", " A Bank"), ("DE89370400440532013000", "")])
def test_account_numbers_before_capital_words(number, after):
    """The numbers are the published examples of their countries, not real accounts."""
    body = f"IBAN: {number}{after}"
    assert [body[a:b] for kind, a, b in personal_data.find_spans(body) if kind == "iban"] == [number]


def test_addresses_with_very_many_zeros():
    body = "0" * 5000 + ".0.0.0 " + "0" * 5000 + "256.0.0.1"
    assert [s for s in personal_data.find_spans(body) if s[0] == "ip"] == [("ip", 0, 5006)]


def test_secrets(documents, docs):
    found = by_id(secret_scan.find_secrets(documents), "spans")
    for doc, body in docs:
        spans = [(s.start, s.kind, s.end) for s in found[doc][0]
                 if s.kind in ("assign", "access", "hex")]
        assert spans == plain.secrets(body)
    masked = secret_scan.mask_secrets(documents)
    assert masked.columns == documents.columns
    left = by_id(secret_scan.find_secrets(masked), "spans")
    assert all(not spans for spans, in left.values())
    assert by_id(masked, "text")[0] == (None,)


def test_trigram_queries():
    assert secret_scan.trigram_query("[0-9a-f]{24,}") == ("and", (("and", ()),))
    query = secret_scan.trigram_query(r"(?i:Token|api_?key)[:=]")
    postings = secret_scan.build_postings([b"my TOKEN", b"api key", b"tok en"], [
        b"tok", b"oke", b"ken", b"api", b"key"])
    assert secret_scan.candidates(query, postings, 3).tolist() == [True, True, False]


def test_repeated_strings(documents, docs):
    for width in (60, 400):
        found = suffix_dedup.remove_repeated_strings(documents, width)
        got = {d: (*row[:3], hashlib.sha256(row[3]).hexdigest()) for d, row in by_id(
            found, "n_bytes", "n_removed", "n_spans", "kept").items()}
        assert got == plain.repeated_strings(docs, width)


def test_a_line_that_most_documents_have(spark, monkeypatch):
    """Its passages all differ and don't fit into one shard."""
    def limited(body):
        assert len(body) < 100_000
        return suffix_array.suffix_array(body)
    monkeypatch.setattr(suffix_dedup, "suffix_array", limited)
    monkeypatch.setattr(suffix_dedup, "ANCHOR_BYTES", 20_000, raising=False)
    pick = random.Random(4)
    line = "".join(pick.choices("abcdefgh ", k=150))
    passage = line + "".join(pick.choices("abcdefgh ", k=100))
    docs = [(d, "".join(pick.choices("stuvwxyz ", k=300)) + (line if d % 4 else passage)
             + "".join(pick.choices("stuvwxyz ", k=300))) for d in range(600)]
    found = suffix_dedup.remove_repeated_strings(
        spark.createDataFrame(docs, "doc_id long, text string"), 200)
    got = {d: (*row[:3], hashlib.sha256(row[3]).hexdigest()) for d, row in by_id(
        found, "n_bytes", "n_removed", "n_spans", "kept").items()}
    assert got == plain.repeated_strings(docs, 200)
    assert sum(row[1] > 0 for row in got.values()) == 150


def test_strings_by_their_own_hash(documents, docs, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "ANCHOR_BYTES", 0)
    test_repeated_strings(documents, docs)


def test_suffix_arrays():
    pick = np.random.default_rng(5)
    for size in [*range(12), 200, 500]:
        for letters in (1, 2, 4, 250):
            body = pick.integers(0, letters, size).astype(np.uint8)
            raw, order = body.tobytes(), suffix_array.suffix_array(body)
            assert order.tolist() == sorted(range(size), key=lambda i: raw[i:])
            shared = suffix_array.common_prefixes(body, order)
            for a, b in zip(order, order[1:]):
                assert shared[b] == len(os.path.commonprefix([raw[a:], raw[b:]]))


def test_repeated_passages(documents, docs):
    found = window_dedup.remove_repeated_passages(documents)
    got = {d: (*row[:2], plain.digest(row[2].encode())) for d, row in by_id(
        found, "n_words", "n_removed", "kept").items()}
    assert got == plain.repeated_passages(docs, 20)


def test_quality_counts(documents, docs):
    got = by_id(quality_rules.with_statistics(documents), *quality_rules.COUNTS[:5])
    assert got == {d: plain.quality_counts(t) for d, t in docs}


def test_learned_rules(spark):
    """Poor documents have many symbols or shout; the rules must find both on other rows."""
    def rows(seed):
        pick = np.random.default_rng(seed)
        good = pick.random(600) < 0.7
        shout = ~good & (pick.random(600) < 0.5)
        return [(i, 100, 500, 0 if g or s else 60, 0, 0, 5, 400 if s else 9, 0, int(g))
                for i, (g, s) in enumerate(zip(good.tolist(), shout.tolist()))]
    schema = "doc_id long, " + ", ".join(f"{c} long" for c in quality_rules.COUNTS) + ", quality int"
    train, test = (spark.createDataFrame(rows(seed), schema) for seed in (1, 2))
    learned = quality_rules.learn_rules(quality_rules.labelled_features(train.drop("quality"), train))
    assert len(learned) == 2
    judged = test.withColumn("rule", quality_rules.first_rule(learned))
    assert judged.filter(F.col("rule").isNull() != (F.col("quality") == 1)).count() == 0
    only_good = train.filter("quality = 1")
    assert quality_rules.learn_rules(
        quality_rules.labelled_features(only_good.drop("quality"), only_good)) == []


def test_near_duplicates(documents, docs):
    prints = {d: plain.simhash(t) for d, t in docs}
    want = plain.components(prints, 2)
    got = by_id(simhash.near_duplicates(documents), "fingerprint", "component_id")
    assert got == {d: (p - (p >> 63 << 64), want[d]) for d, p in prints.items()}
    kept = simhash.keep_first(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == set(want.values())


def test_one_copy_stays_whatever_its_id(odd):
    kept = simhash.keep_first(odd).collect()
    assert sorted((r.doc_id, (r.text or "")[:5]) for r in kept) == [(1, "word "), (2, ""), (2, "other")]
    unnamed = simhash.keep_first(odd.filter("doc_id is null")).collect()
    assert sorted((r.text or "")[:5] for r in unnamed) == ["", "word "]


def test_close_fingerprints_in_small_and_large_groups(spark):
    pick = np.random.default_rng(3)
    values = {0}
    for centre in pick.integers(0, 1 << 63, 5).tolist():
        for _ in range(60):
            centre ^= sum(1 << int(b) for b in pick.choice(64, pick.integers(1, 5), False))
            values.add(centre)
    want = plain.components(dict(enumerate(sorted(values))), 2)
    signed = [(v - (v >> 63 << 64),) for v in sorted(values)]
    frame = spark.createDataFrame(signed, "fingerprint long")
    odd = plain.components(dict(enumerate(sorted(values))), 3)
    for bits, limit, want in ((2, 1, want), (2, 3, want), (2, 512, want), (3, 1, odd)):
        links = simhash.link_fingerprints(frame, bits, limit)
        roots = {r.node: r.root for r in components.connected_components(links).collect()}
        groups: dict = {}
        for i, (v,) in enumerate(signed):
            groups.setdefault(roots.get(v, v), set()).add(want[i])
        assert all(len(g) == 1 for g in groups.values())
        assert len(groups) == len(set(want.values()))


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 400).selectExpr("id a", "id - 1 b").union(
        spark.createDataFrame([(1000, 1001), (5, 5)], "a long, b long"))
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    assert roots == {**dict.fromkeys(range(400), 0), 1000: 1000, 1001: 1000}


def test_mix(documents, docs):
    rows = mixing.mix_sources(documents, bin_rows=3).collect()
    sizes = {d: len((t or "").encode().split()) for d, t in docs}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    taken, target = {}, {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        full = r.target // r.source_size
        assert full * r["size"] <= r.taken <= (full + 1) * r["size"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in taken)
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    again = mixing.mix_sources(documents.repartition(5), bin_rows=3).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in rows}
    assert mixing.mixed_documents(documents).columns == documents.columns


def test_columns_of_any_name_and_empty_tables(spark, nothing):
    names = ["_row", "_n", "_id", "_hash", "_copies", "_copy", "row", "n", "s", "rule", "col", "n_words"]
    docs = [(i, f"word{i} " * 40 + f"end{i}") for i in range(20)]
    extra = spark.createDataFrame(docs, "doc_id long, text string").withColumn("source", F.lit("s"))
    extra = extra.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in names])
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    for stage in (simhash.keep_first, mixing.mixed_documents, secret_scan.mask_secrets,
                  lambda d: quality_rules.keep_good(d, labels)):
        out = stage(extra)
        assert out.columns == extra.columns
        assert all(r[name] == f"{name}{r.doc_id}" for r in out.collect() for name in names)
        assert stage(nothing).count() == 0


def test_bins_are_even_where_weights_are_low(spark):
    """Documents of low quality have large keys; no range of them gets more rows than others."""
    poor = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"),
                                    F.concat(F.lit("# $ % & "), "id").alias("text"))
    rows = mixing.mix_sources(poor, bin_rows=500)
    assert rows.agg(F.sum("taken")).first()[0] == 30_000
    sizes = mixing.key_ranges(mixing.sized_documents(poor), 500, 0).groupBy("_bin").count().collect()
    assert max(r["count"] for r in sizes) < 1000


def test_budget_is_shared_again_above_the_cap(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0), ("d", 0, 5.0)],
                                    "source string, source_size long, weight double")
    shares = {r.source: r.target for r in mixing.share_budget(sources).collect()}
    assert shares == {"a": 30, "b": pytest.approx(120), "c": pytest.approx(60), "d": 0}


def test_packing_lengths():
    pick = np.random.default_rng(2)
    for lengths in ([5, 5, 5, 3, 3, 2, 2, 7, 10], [6] * 7, [10], pick.integers(1, 2049, 3000),
                    pick.integers(1, 300, 2000), pick.integers(700, 1100, 500)):
        lengths = np.array(lengths)
        size = 10 if lengths.max() <= 10 else 2048
        sequence, offset = packing.pack_lengths(lengths, size)
        for s in np.unique(sequence):
            at = np.argsort(offset[sequence == s])
            ends = np.cumsum(lengths[sequence == s][at])
            assert ends[-1] <= size and (offset[sequence == s][at] == ends - lengths[sequence == s][at]).all()
        if size == 2048 and lengths.max() < 300:
            assert sequence.max() + 1 == -(-lengths.sum() // size)


def test_packing_finds_fillings_behind_many_others():
    """1000 + 548 + 500 is a full sequence; pieces of 801 to 999 leave a gap and come first."""
    lengths = np.array([1000, 548, 500] * 3000 + [*range(801, 1000)])
    assert packing.pack_lengths(lengths)[0].max() + 1 == 3000 + 100


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_packed_ids(documents, docs):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, words = Tokenizer.from_file(path), packing.WordTokenizer(path)
    extra = ["It's A_b x1y ΑΣ Σας <|endoftext|> a<|endoftext|>b e\u0301t \x01 a\x01b ÀÉ!! ﬁ µm ªº İx"]
    for body in [t or "" for _, t in docs] + extra:
        ids = np.frombuffer(words.ids(body.encode()), "<u4")
        assert ids.tolist() == whole.encode(body, add_special_tokens=False).ids
    rows = packing.pack_documents(documents, path, 64).collect()
    assert sum(r.length for r in rows) == sum(
        len(whole.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in docs)
    assert {r.doc_id for r in rows} == {d for d, _ in docs} and max(r.length for r in rows) == 64


@pytest.mark.parametrize("run", [
    personal_data.find_personal_data, secret_scan.find_secrets, secret_scan.mask_secrets,
    suffix_dedup.remove_repeated_strings, window_dedup.remove_repeated_passages,
    quality_rules.with_statistics, simhash.near_duplicates, mixing.mix_sources])
def test_null_ids_repeated_rows_and_empty_tables(run, odd, nothing):
    ids = sorted(str(r.doc_id) for r in run(odd).collect())
    assert ids == ["1", "1", "2", "2", "None", "None", "None"]
    assert run(nothing).count() == 0


def test_repeated_rows_are_one_document(odd):
    removed = {(r.doc_id, r.n_words): r.n_removed
               for r in window_dedup.remove_repeated_passages(odd).collect()}
    assert removed[(1, 31)] == 29 and removed[(None, 31)] == 31


def test_window_ids():
    ids = np.array([1, 2, 3, 1, 2, 3, 1, 9])
    found = text.window_ids(ids, 3)
    assert found[0] == found[3] and len(set(found)) == len(found) - 2 + (found[1] != found[4])
    assert text.window_ids(np.arange(9), 3) is None
