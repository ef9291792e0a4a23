"""Each corpus operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fieldkit.llm import exact, langid, leaks, lines, near, packing, quality, sequences, shards, urls
from fieldkit.llm.tokens import Encoder, tokenizer_json
from fieldkit.llm.words import WordHasher, runs


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghilmnorstu") for _ in range(pick.randint(2, 8))) for _ in range(words))


def test_exact_copies_match_brute_force(docs, rows):
    got = exact.exact_copies(docs, counters=2).collect()
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    assert len(got) == len(rows)
    for r in got:
        text = next(x[1] for x in rows if x[0] == r.doc_id)
        group = [x for x in rows if norm(x[1]) == norm(text)]
        best = min(group, key=lambda x: (-len(x[1] or ""), x[0] is None, x[0] or 0))
        assert (r.keep_id, r.group_size) == (best[0], len(group))
        assert r.text_sha256 == hashlib.sha256(norm(text).encode()).hexdigest()


def test_frequent_digests_survive_small_summaries(spark):
    values = [b"hot"] * 400 + [str(i).encode() for i in range(600)]
    random.Random(1).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "digest binary").repartition(7)
    assert b"hot" in {bytes(r.digest) for r in exact.frequent_digests(df, 3).collect()}


def test_aligned_is_the_longest_common_subsequence_in_the_band():
    pick = random.Random(5)
    for _ in range(60):
        a, b = ([pick.randint(0, 5) for _ in range(pick.randint(1, 14))] for _ in range(2))
        for band in (1, 3, 20):
            best = np.zeros((len(a) + 1, len(b) + 1), int)
            for i, j in itertools.product(range(len(a)), range(len(b))):
                hit = a[i] == b[j] and abs(i - j) <= band
                best[i + 1, j + 1] = max(best[i, j] + hit, best[i, j + 1], best[i + 1, j])
            assert near.aligned(np.array(a), np.array(b), band) == best[-1, -1]


def test_near_copies(docs):
    got = {r.doc_id: r.class_id for r in near.near_copies(docs).collect()}
    assert got == {i: {1: 0, 2: 0, 6: 5, 7: 5, 9: 8}.get(i, i) for i in range(13)}


def test_near_copies_of_a_hub_find_each_other(spark):
    base, texts = prose(9, 400).split(), []
    for i in range(40):
        own = list(base)
        for k in random.Random(i).sample(range(400), 5 if i else 0):
            own[k] = f"edit{i}"
        texts.append((i, " ".join(own)))
    texts += [(100 + i, prose(100 + i, 300)) for i in range(30)]
    got = near.near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got if r.class_id == 0} == set(range(40))
    assert all(r.kept for r in got if r.doc_id >= 100)


def test_near_copies_on_pages_with_a_large_template(spark):
    template, texts = prose(20, 784), []
    for i in range(40):  # 780 of 900 word runs are template; two pages share 802, a similarity of 0.804
        shared = prose(1000 + i, 22)
        pages = [f"{template} {shared} {prose(seed + i, 98)}" for seed in (2000, 3000)]
        texts += [(4 * i + k, page) for k, page in enumerate(pages)]
        if i % 2:  # each page also has a close copy of its own
            texts += [(4 * i + 2 + k, page + " end") for k, page in enumerate(pages)]
    got = near.near_copies(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 4 for i, _ in texts}


def test_repeated_lines_match_brute_force(spark):
    pick = random.Random(3)
    bank = [prose(i, pick.randint(0, 9)) for i in range(6)]
    texts = [[bank[pick.randint(0, 5)] for _ in range(pick.randint(1, 12))] for _ in range(25)]
    df = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(df, min_words=15).collect()}
    size = lambda part: sum(len(x.split()) for x in part)
    for i, own in enumerate(texts):
        gone = set()
        for a in range(len(own)):
            for k, other in enumerate(texts[:i + 1]):
                for b in range(len(other) if k < i else a):
                    n = 0
                    while a + n < len(own) and b + n < len(other) and own[a + n] == other[b + n]:
                        n += 1
                    if size(own[a:a + n]) >= 15:
                        gone |= set(range(a, a + n))
        assert got[i] == "\n".join(x for k, x in enumerate(own) if k not in gone)


def test_lines_of_odd_rows(docs, rows):
    got = lines.drop_repeated_lines(docs).toDF(*docs.columns, "cut").collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if r.cut} == {1, 4}


def test_url_rules_and_model(spark):
    cases = {"http://A.com/x?q": ("a.com", "/x", "com/", "allow"), "https://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
             "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "http://x.net/fr/#a/b": ("x.net", "/fr/", "net/fr/", "block"), "http://notcom/x": ("notcom", "/x", None, None),
             None: ("", "", None, None), "nothing": ("", "", None, None), "http://best-casino.org/en/9": ("best-casino.org", "/en/9", None, "block"),
             "http://town-library.org/en/9": ("town-library.org", "/en/9", None, "allow")}
    df = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    for r in urls.url_verdicts(df).collect():
        host, path, rule, verdict = list(cases.values())[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == (verdict or r.verdict)


def test_minimax_cuts_match_brute_force():
    pick = random.Random(2)
    for _ in range(80):
        sizes, k = [pick.randint(0, 9) for _ in range(pick.randint(0, 9))], pick.randint(1, 4)
        largest = lambda cuts: max([0, *(sum(sizes[a:b]) for a, b in zip(cuts, [*cuts[1:], len(sizes)]))])
        best = min(largest([0, *c]) for c in itertools.combinations_with_replacement(range(len(sizes) + 1), k - 1))
        assert largest(shards.minimax_cuts(sizes, k)) == best


def test_shards_keep_copies_together_and_number_their_rows(docs, rows):
    got = shards.balanced_shards(docs, 4).collect()
    assert len(got) == len(rows)
    by_text: dict = {}
    for r in got:
        text = next(x[1] for x in rows if x[0] == r.doc_id) or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
        assert by_text.setdefault(text, r.shard) == r.shard
    for s in {r.shard for r in got}:
        assert sorted(r.slot for r in got if r.shard == s) == list(range(sum(r.shard == s for r in got)))


@pytest.mark.parametrize("name,end", [("byte_bpe_50k.json", 0), ("word_bpe_49k.json", 1)])
def test_encoder_equals_the_tokenizer(name, end):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = ["a  b", "a \nb\n\nc ", "  x", "it's HE'LL", "Straße ÀÉ İ Σας", "tab\t\n\nb", "", None, " \n", "a\x1cb c", "日本 12,5 _x_", "naïve, yes.",
             "x² m³ a½", "\none.\nTwo###\nthree\n", "end'\n's $$$ a_b_ (c) d).", "word.\"", "ªb º µm"]
    ids, starts = Encoder(tokenizer_json(name), end)(texts)
    for i, text in enumerate(texts):
        assert ids[starts[i]:starts[i + 1]].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, end]


def test_known_words_and_marks_are_not_encoded_again():
    encoder, encoded = Encoder(tokenizer_json("byte_bpe_50k.json"), 0), []

    class Counting:
        def tokenize(self, word, model=encoder.model):
            encoded.append(word)
            return model.tokenize(word)

    encoder.model = Counting()
    encoder(["so été so été, so été. so, été!)"])
    assert len(encoded) == len(set(encoded)) == 3  # "so" with and without a space before it, and "été"


def test_few_known_words_give_the_same_pieces(spark, docs):
    tokenizer = tokenizer_json("word_bpe_49k.json")
    encoder = Encoder(tokenizer, 1, 50)
    for start in range(0, 1000, 20):
        encoder([" ".join(f"w{i}" for i in range(start, start + 20))])
        assert len(encoder.known) <= 50 + 20
    few, many = (packing.token_pieces(docs, tokenizer, known_words=n).collect() for n in (3, 1000))
    assert sorted(map(repr, few)) == sorted(map(repr, many))


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    files = sequences.write_sequences(docs, f"file://{tmp_path}/out", tokenizer_json("byte_bpe_50k.json"), length=64)
    got = sequences.read_documents(files).orderBy("start").collect()
    encoder = Encoder(tokenizer_json("byte_bpe_50k.json"), 0)
    want, start = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), 0
    assert len(got) == len(rows)
    for r, row in zip(got, want):
        ids, _ = encoder([row[1]])
        assert tuple(r) == (row[0], start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
        start += len(ids)
    file = sequences.SequenceFile(files.orderBy("file").first().path)
    assert len(file.sequence(0)[0]) == 64


def test_best_fit_fills_sequences_without_overlap(docs):
    pick = random.Random(1)
    lengths = [pick.randint(1, 50) for _ in range(900)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    places, used = packing.best_fit(counts, 50), {}
    for n, count in counts.items():
        own = [p for p in places.tolist() if p[0] == n]
        for (_, rank, sequence, offset), end in zip(own, [*(p[1] for p in own[1:]), count]):
            for i in range(end - rank):
                used.setdefault(sequence + i, []).append((offset, n))
    for parts in used.values():
        assert [a for a, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]]
        assert sum(n for _, n in parts) <= 50
    gaps: list[int] = []
    for n in sorted(lengths, reverse=True):  # one piece at a time
        fits = [g for g in gaps if g >= n]
        if fits:
            gaps.remove(min(fits))
        gaps.append((min(fits) if fits else 50) - n)
    assert sum(map(len, used.values())) == 900 and len(used) == len(gaps)
    packed = packing.pack_documents(docs).collect()
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed) > docs.count()


def test_tiling_finds_reordered_passages(spark, docs):
    item = prose(50, 40)
    words = item.split()
    texts = [(0, prose(51, 80) + " " + " ".join(words[20:]) + " mid " + " ".join(words[:20])), (1, prose(52, 90)),
             (2, " ".join(words[:20])), (3, None), (4, item.upper())]
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = leaks.benchmark_leaks(spark.createDataFrame(texts, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in got} == {(0, 7, 1.0), (4, 7, 1.0)}
    assert leaks.benchmark_leaks(docs, bench.limit(0)).count() == 0


def test_tiles_match_brute_force():
    pick = random.Random(4)
    for _ in range(40):
        a, b = ([pick.randint(0, 3) for _ in range(15)] for _ in range(2))
        used_a, used_b, want = set(), set(), 0
        while True:
            best = (0, 0, 0)
            for i, j in itertools.product(range(15), range(15)):
                n = 0
                while i + n < 15 and j + n < 15 and a[i + n] == b[j + n] and i + n not in used_a and j + n not in used_b:
                    n += 1
                best = max(best, (n, -i, -j))
            if best[0] < 3:
                break
            want += best[0]
            used_a |= set(range(-best[1], best[0] - best[1]))
            used_b |= set(range(-best[2], best[0] - best[2]))
        assert sum(n for _, _, n in leaks.tiles(np.array(a, np.uint64), np.array(b, np.uint64), 3)) == want


def test_repetitive_texts_take_seconds(spark):
    """Work must not grow with the square of how often a word or line is repeated."""
    same = np.full(100_000, 7, np.uint64)
    assert leaks.tiles(same[:300], same) == [(0, 0, 300)]
    assert near.similarity(same[:90_000], same) == 0.9
    text = "\n".join(["ten words stand in this line and it is repeated"] * 20_000)
    got = lines.drop_repeated_lines(spark.createDataFrame([(1, text, 3)], "doc_id long, text string, removed_lines int")).first()
    assert (got.removed_lines, got._removed_lines) == (3, 19_999) and "\n" not in got.text


def test_language_and_quality_on_held_out_rows(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = langid.document_languages(spark, sf001).where("held_out").join(truth, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "quality")
    got = quality.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in got if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9


def test_marginals_match_enumeration():
    good, follow = np.array([0.3, -1.0, 2.0]), np.array([[0.5, -0.2], [0.1, 0.9]])
    weights = {y: np.exp(sum(g * k for g, k in zip(good, y)) + sum(follow[a, b] for a, b in zip(y, y[1:])))
               for y in itertools.product((0, 1), repeat=3)}
    want = [sum(w for y, w in weights.items() if y[i]) / sum(weights.values()) for i in range(3)]
    assert np.allclose(quality.marginals(good, follow, np.array([0, 3, 3]))[0], want)


def test_odd_rows_and_nothing_to_learn(spark, docs, rows):
    got = langid.identify(docs).collect()
    assert len(got) == len(rows) and {r.doc_id for r in got if r.lang_pred == "und"} == {5, 6, 7, 11}
    empty = docs.limit(0)
    for result in (langid.identify(empty), exact.exact_copies(empty), near.near_copies(empty), lines.drop_repeated_lines(empty),
                   shards.balanced_shards(empty), packing.pack_documents(empty),
                   quality.text_quality(docs, docs.select("text", "lang").limit(0).selectExpr("text", "1 as label")).limit(0)):
        assert result.count() == 0


def test_pipeline_on_odd_rows(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, prose(3, 100))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 4, 8, 10, 12, None} | ({2} & {r.doc_id for r in kept.collect()})
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} >= {0, 4, 8, 10, 12, None}


def test_documents_without_any_label_stay(spark, docs, rows):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_language(spark, unlabelled, "").collect()
    assert sorted(str(r.doc_id) for r in kept) == sorted(str(r[0]) for r in rows if re.search("[a-z]", r[1] or ""))


def test_missing_languages_are_filled(spark, sf001):
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    some = F.when(F.col("doc_id") % 3 > 0, F.col("lang"))
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("lang", some).withColumn("score", F.lit("own"))
    kept = corpus_pipeline.known_language(spark, docs, sf001)
    assert kept.columns == docs.columns
    filled = [r for r in kept.collect() if r.doc_id % 3 == 0 and truth[r.doc_id]]
    assert len(filled) > 300 and sum(r.lang == truth[r.doc_id] for r in filled) >= 0.95 * len(filled)


def test_word_runs_do_not_depend_on_the_batch():
    texts = ["One  two\nthree", "", "four ONE two three", None]
    words, at = WordHasher()(pa.array(texts))
    alone = [WordHasher()(pa.array([t]))[0].tolist() for t in texts]
    assert [words[a:b].tolist() for a, b in zip(at, at[1:])] == alone
    assert runs(words[:3], 3)[0] == runs(words[4:7], 3)[0]
