"""Operators on texts against brute force, round trips and held-out labels. All texts are made up."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessella.llm import bpe, compression_quality, divergence, rans, simhash, surrogates

ODD = [None, "", " ", "\n\n  x", "a" * 5000, "it's 12 o'clock!!  \t ok", "日本語 é 😀　\x1c x", "same text", "same text", "word " * 3000]


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def reference(ranks):
    import tiktoken

    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.vocabulary(ranks).rank, special_tokens={})


def test_encoding_equals_the_reference_and_decodes_again(spark, make_docs, ranks, reference):
    docs = make_docs(ODD).withColumn("ids", F.lit("clash")).withColumn("decoded", F.lit(1))
    encoded = bpe.encode(docs, ranks)
    got = {r.doc_id: list(r.ids) for r in encoded.collect()}
    assert got == {k: reference.encode_ordinary(t or "") for k, t in enumerate(ODD)}
    decoded = {r.doc_id: bytes(r.decoded).decode() for r in bpe.decode(encoded, ranks).collect()}
    assert decoded == {k: t or "" for k, t in enumerate(ODD)}
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_edits_give_the_encoding_of_the_new_text(spark, ranks, reference):
    rng, rows = random.Random(3), []
    for k in range(300):
        text = "".join(rng.choice("ab'stre  \n!1é") for _ in range(rng.randrange(40)))
        start = rng.randrange(len(text) + 1)
        rows.append((k, text, reference.encode_ordinary(text), start, rng.randrange(start, len(text) + 1), rng.choice(["", " x", "'s", "\n"])))
    rows.append((300, "open end", reference.encode_ordinary("open end"), None, None, "ing"))
    edits = spark.createDataFrame(rows, "doc_id long, text string, ids array<int>, start int, stop int, replacement string")
    for row in bpe.reencode_edits(edits, ranks).collect():
        assert list(row.ids) == reference.encode_ordinary(row.text)
        if row.doc_id == 300:
            assert row.text == "open ending"


def test_appending_to_a_prefix_table(ranks):
    vocabulary = bpe.vocabulary(ranks)
    table = bpe.PrefixTable(vocabulary)
    for end in range(1, 30):
        piece = b"internationalisationofthewords"[:end]
        assert table.append(piece[-1:]).ids() == bpe.PrefixTable(vocabulary).append(piece).ids()


def test_near_duplicate_groups_match_all_pairs(spark, make_docs):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(400)}" for _ in range(120)] for _ in range(12)]
    texts = [" ".join(b[:k] + [f"new{k}"] + b[k + 1 :]) for b in base for k in range(0, 120, 12)] + ODD
    rows = simhash.near_duplicates(make_docs(texts), tree_size=4).collect()
    prints = {r.doc_id: r["print"] & (2**64 - 1) for r in rows}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[k]] == group[k] for k in group) and all(
            group[a] == group[b] for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3
        ):
            break
    assert {r.doc_id: r.component_id for r in rows} == group
    assert prints[len(texts) - len(ODD)] == 0
    kept = simhash.drop_near_duplicates(make_docs(texts))
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_surrogates_are_consistent_distinct_and_complete(spark, make_docs):
    texts = [  # invented people and numbers
        "Mrs. Anna Smith and Mr. Smith: x.1@mail.example.com, +1 (136) 555-7479",
        "X.1@MAIL.EXAMPLE.COM +1 136 555 7479, 4111 1111 1111 1111 +1 (826) 555-4081 190.137.223.204", "version 3.1 of 2020", None, "",
        " ".join(f"10.0.{k // 250}.{k % 250}" for k in range(2000)),
    ]
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(make_docs(texts), "key").collect()}
    assert [out[k] for k in (2, 3, 4)] == texts[2:5]
    first, second = out[0].split(), out[1].split()
    assert first[0] == "Mrs." and first[2] == first[5].rstrip(":") and "Smith" not in out[0]
    assert first[6].rstrip(",").upper() == second[0]
    assert "".join(c for c in " ".join(first[7:]) if c.isdigit()) == "".join(second[1:5]).strip("+,")
    digits = [int(d) for d in "".join(second[5:9])][::-1]
    assert sum(d if k % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for k, d in enumerate(digits)) % 10 == 0
    assert "190" not in out[1] and out[1].count(".") == 6
    assert len(set(out[5].split())) == 2000 and not set(out[5].split()) & set(texts[5].split())


def test_surrogates_cover_common_forms(spark, make_docs):
    texts = {  # invented people and numbers, each with what must be gone and what must stay
        "call (212) 555-0187 now": (["555", "0187"], "now"), "Tel. 030 12345678 ab": (["12345678"], "ab"),
        "+33 6 12 34 56 78 42 people": (["12 34", "56 78"], " 42 people"), "+1.212.555.0187 x": (["0187"], "x"),
        "+49 151 23 45 67 89 y": (["45 67", "89 y"], "y"), "+1 (212) 555-0187 42 people": (["0187"], " 42 people"),
        "card 3782 822463 10005 ok": (["822463", "10005"], "ok"), "Dr. Anna Smith left": (["Anna", "Smith"], "left"),
        "Herr Dr. Müller kam": (["Müller"], "kam"), "Mr. McDonald ate": (["Mc", "Donald"], "ate"),
        "Mrs Anna Smith met Bob. Later Smith and SMITH left Smithfield": (["Smith ", "SMITH", "Anna"], "left Smithfield"),
        "on 01.02.2024 12:30 we sold 1,200 300 4000 of 3.14159": ([], "on 01.02.2024 12:30 we sold 1,200 300 4000 of 3.14159"),
    }
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(make_docs(list(texts)), "key").collect()}
    for k, (text, (gone, kept)) in enumerate(texts.items()):
        assert out[k].endswith(kept) and not [g for g in gone if g in out[k]], (text, out[k])
    digits = ["".join(c for c in out[k] if c.isdigit()) for k in (0, 3, 5)]
    assert "1" + digits[0] == digits[1] == digits[2][:-2]
    smith = out[10].split()
    assert smith[2] == smith[6] == smith[8].capitalize() == out[7].split()[2] and smith[1] == out[7].split()[1]


def test_surrogates_in_texts_of_any_length(spark, make_docs):
    # Made-up addresses and names as long as a text.
    texts = ["x@a" + ".a" * 200_000, "Mr. " + "Ab" * 200_000, "Mr. " + "Ab-" * 130_000 + "Cd", "A" * 400_000, "1 2 " * 100_000]
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(make_docs(texts), "key").collect()}
    assert all(".a.a" not in out[0] and "AbAb" not in out[k] and "Ab-" not in out[k] for k in (1, 2))
    assert [out[3], out[4]] == texts[3:]


def test_quality_counts_match_brute_force(spark, make_docs):
    rng = random.Random(9)
    texts = ODD + [" ".join(rng.choice("ab") for _ in range(n)) for n in (7, 8, 9, 30, 90)] + ["x y\nx y\n\n \nz # $"]
    for row in divergence.judge(make_docs(texts, lang=None)).collect():
        text = texts[row.doc_id] or ""
        words = [w.decode() for w in text.encode().replace(b"\x1c", b"_").split()]
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        count, covered = Counter(windows), set()
        for k, window in enumerate(windows):
            if count[window] > 1:
                covered.update(range(k, k + 8))
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert row.kept == (not row.base_failed)


def test_rules_separate_the_languages_own_documents(spark, data_dir):
    tables = {t: spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels")}
    judged = divergence.judge(tables["documents"]).where("not base_failed").join(tables["labels"], "doc_id")
    shares = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.98 and shares[0] < 0.4


def test_copies_of_a_junk_text_do_not_shift_the_rules(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.where("lang = 'de'").checkpoint()
    judged = divergence.judge(docs).join(labels, "doc_id").where("not base_failed and n_words >= 200").checkpoint()
    junk = judged.where("quality = 0 and not kept").orderBy(F.desc("character_distance"), "doc_id").first().doc_id
    copies = docs.where(F.col("doc_id") == junk).withColumn("doc_id", F.explode(F.sequence(F.lit(-docs.count() // 2), F.lit(-1))))
    again = divergence.judge(docs.unionByName(copies.select(docs.columns)))
    assert again.where("doc_id < 0 and kept").count() == 0
    changed = judged.select("doc_id", "kept").join(again.select("doc_id", F.col("kept").alias("now")), "doc_id").where("kept != now")
    assert changed.count() <= 0.01 * judged.count()


def test_quality_scores_on_held_out_labels(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = compression_quality.fit_on_labels(docs.where(~held_out), labels.where(~held_out), per_label=400)
    scored = compression_quality.score(docs, model).join(labels.where(held_out), "doc_id")
    right = scored.agg(F.avg(((F.col("score") >= 0.5) == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.9
    empty = compression_quality.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model)
    assert all(0 <= r.score < 0.5 for r in empty.collect())


@pytest.mark.parametrize("texts, good", [([], []), ([""] * 4, [True, False] * 2), (["a b c"] * 5, [True] * 5), (["good one", "bad"] * 3, [True, False] * 3)])
def test_quality_scores_with_few_labels(spark, make_docs, texts, good):
    model = compression_quality.fit(texts, good)
    scores = [r.score for r in compression_quality.score(make_docs([None, "", "good one", "bad"]), model).collect()]
    assert len(scores) == 4 and all(0 < s < 1 for s in scores)
    if len(set(good)) < 2:
        assert scores == pytest.approx([(sum(good) + 1) / (len(good) + 2)] * 4)


@pytest.mark.parametrize("n", [0, 1, 255, 257, 5000, 200_000])
def test_token_segments_round_trip(n):
    tokens = np.minimum(np.random.default_rng(n).zipf(1.3, n), 60_000).astype("u4")
    segment = rans.encode_segment(tokens) | {"lengths": [n]}
    assert (rans.decode_segment(segment) == tokens).all()
    assert (rans.decode_segment(segment, n // 3, n // 2) == tokens[n // 3 : n // 2]).all()
    if n:
        segment["payload"] = segment["payload"][:-1] + bytes([segment["payload"][-1] ^ 1])
        with pytest.raises(ValueError):
            rans.decode_segment(segment)


def test_token_files_hold_what_the_library_encodes(spark, make_docs, tokenizer_dir, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        rans.write_tokens(make_docs(ODD), f"{scratch}/tokens", file.read(), end_id=2)
    start = 0
    for row in rans.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        wanted = [*library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == wanted
        assert (row.start, row.n_tokens) == (start, len(wanted))
        start += len(wanted)
