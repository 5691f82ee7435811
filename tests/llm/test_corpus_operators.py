"""Corpus operators against brute-force versions on small rows, odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from capacity_engine.llm import (
    exact_dedup,
    language_id,
    licenses,
    mixing,
    near_copies,
    nearest,
    packing,
    pseudonyms,
    sharding,
    token_counts,
)
from capacity_engine.llm.components import connected_components
from capacity_engine.llm.queries import tokenizer_file
from capacity_engine.session import BATCH_BYTES, materialize

SCHEMA = "doc_id long, text string, lang string, source string, size int, kept string, _extra int"


def make_texts() -> list[str | None]:
    """Made-up texts: copies, near copies, odd white space, empty, null and very long ones."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 7))) for _ in range(400)]
    texts: list[str | None] = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 120))) for _ in range(60)]
    texts += texts[:10] + [texts[0]] * 15
    for text in texts[10:25]:
        words = text.split()
        words[draw.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    long = " ".join(draw.choices(vocabulary, k=9000))
    chain = [draw.choices(vocabulary, k=100)]  # each like the next one, the first unlike the last
    for start in range(0, 96, 4):
        chain.append([*chain[-1][:start], *draw.choices(vocabulary, k=4), *chain[-1][start + 4 :]])
    odd = [None, "", "  \t\n ", "one", "Two words", "a  b\n\nc\x0bd\x1ce", "<|endoftext|> <s> 漢字 🙂", "x" * 5000, long, long]
    return [*texts, *odd, *map(" ".join, chain)]


TEXTS = make_texts()
ROWS = [(i * 7, text, None, [None, "a", "b", "B", "é"][i % 5 if i > 40 else 1], i, "own", i) for i, text in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "docs")
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_match_grouping_by_text(docs, empty):
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[text or ""].append(doc_id)
    got = {r.doc_id: r for r in exact_dedup.mark_copies(docs).collect()}
    assert len(got) == len(ROWS)
    for text, ids in groups.items():
        for doc_id in ids:
            row = got[doc_id]
            assert (row.keep_id, row.group_size, row.kept) == (max(ids), len(ids), doc_id == max(ids))
            assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())
    assert exact_dedup.mark_copies(empty).count() == 0


def test_a_full_filter_sends_more_rows_the_exact_way_with_the_same_result(docs, monkeypatch):
    expected = sorted(exact_dedup.mark_copies(docs).select("doc_id", "keep_id").collect())
    monkeypatch.setattr(exact_dedup, "SLICE_BITS", 64)
    monkeypatch.setattr(exact_dedup, "MAX_SLICES", 1)
    assert sorted(exact_dedup.mark_copies(docs).select("doc_id", "keep_id").collect()) == expected


def test_mix_meets_targets_with_whole_documents(docs, empty):
    rows = mixing.mix(docs).collect()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text, *_ in ROWS}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    names = sorted((s for s in by_source if s is not None), key=lambda s: s.encode()) + [None]
    weights = {s: i % 3 + 1 for i, s in enumerate(names)}
    totals = {s: sum(r["size"] for r in own) for s, own in by_source.items()}
    targets, fixed = {}, set()
    while True:  # share by weight, stop the full ones, share what is left again
        rest = sum(totals.values()) - sum(3 * totals[s] for s in fixed)
        open_weight = sum(weights[s] for s in names if s not in fixed)
        targets = {s: 3 * totals[s] if s in fixed else rest * weights[s] / open_weight for s in names}
        over = {s for s in names if s not in fixed and targets[s] > 3 * totals[s]}
        if not over:
            break
        fixed |= over
    for source, own in by_source.items():
        assert own[0].target == pytest.approx(targets[source])
        assert own[0].source_size == totals[source]
        assert max(r.copies for r in own) <= 3
        taken = sum(r["size"] * r.copies for r in own)
        assert abs(taken - targets[source]) <= max(r["size"] for r in own) / 2 + 1
    assert sorted(mixing.mix(docs).collect(), key=str) == sorted(rows, key=str)
    repeated = Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    assert repeated == Counter({r.doc_id: r.copies for r in rows if r.copies})
    assert mixing.mixed_documents(empty).columns == docs.columns and mixing.mix(empty).count() == 0


def test_documents_without_words_come_no_oftener_than_others(spark):
    rows = [(i, "many words here", "a") for i in range(200)] + [(200 + i, "" if i % 2 else "word", "b") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    repeated = Counter(r.doc_id for r in mixing.mixed_documents(table).collect() if r.source == "b")
    assert max(repeated.values()) == 3 and max(r.copies for r in mixing.mix(table).collect()) == 3


def test_shards_are_even_and_slots_gapless(spark, docs, empty):
    many = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "the same").otherwise(F.repeat(F.lit("x"), F.col("id").cast("int") % 90)).alias("text")
    )
    for table, slack in ((many, 0.01), (docs, None)):
        rows = sharding.shard_by_bytes(table, shards=4).collect()
        assert len(rows) == table.count()
        slots = defaultdict(list)
        for r in rows:
            assert r["size"] == len((r.text or "").encode()) + 1
            slots[r.shard].append(r)
        for own in slots.values():
            assert sorted(r.slot for r in own) == list(range(len(own)))
        if slack:
            parts = [sum(r["size"] for r in own) for own in slots.values()]
            assert len(parts) == 4 and max(parts) < (1 + slack) * sum(parts) / 4
    assert sharding.shard_by_bytes(empty).count() == 0


def test_token_counts_equal_the_library(docs, empty):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    rows = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model")).collect()
    texts = {i: text or "" for i, text, *_ in ROWS}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in rows} == {
        i: (len(text.encode()), len(library.encode(text))) for i, text in texts.items()
    }
    assert token_counts.count_tokens(empty, tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_written_space_marks_count_like_spaces():
    path = tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        merger = token_counts.PairMerger(file.read())
    draw = random.Random(6)
    texts = ["▁ ▁", "▁", " ▁a", "a▁\n▁ b"] + ["".join(draw.choices("▁ \nab", k=draw.randint(1, 12))) for _ in range(300)]
    assert [merger.count(text) for text in texts] == [len(library.encode(text)) for text in texts]


def test_copies_of_a_frequent_text_share_a_shard(spark):
    rows = [(i, "often" * 9 if i % 8 == 0 else f"{i} {'x' * (i % 50)}") for i in range(8000)]
    sharded = sharding.shard_by_bytes(spark.createDataFrame(rows, "doc_id long, text string"), whole_texts=True).collect()
    assert len({r.shard for r in sharded if r.doc_id % 8 == 0}) == 1
    bytes_in = Counter()
    for r in sharded:
        bytes_in[r.shard] += r["size"]
    assert max(bytes_in.values()) - min(bytes_in.values()) <= 1000 * 46 + 0.01 * sum(bytes_in.values())


def test_packed_pieces_hold_every_token_once(docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    pieces = packing.token_pieces(docs, path)
    rows = packing.pack(pieces).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == 2048 * r.piece and r.length <= 2048
        texts[r.doc_id] += np.frombuffer(r.token_ids, "<u4").tolist()
        sequences[r.sequence_id].append((r.offset, r.length))
    library = Tokenizer.from_file(path)
    assert texts == {i: library.encode(text or "", add_special_tokens=False).ids + [0] for i, text, *_ in ROWS}
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= -(-sum(map(len, texts.values())) // 2048) + 1
    assert packing.pack(packing.token_pieces(empty, path)).count() == 0


def test_plan_covers_the_histogram():
    counts = np.bincount(np.random.default_rng(3).geometric(0.03, 5000).clip(max=100), minlength=101)
    counts[0] = 0
    used = np.zeros_like(counts)
    plan = packing.plan_sequences(counts)
    for pattern, times in plan:
        assert sum(length * n for length, n in pattern.items()) <= 100
        for length, n in pattern.items():
            used[length] += times * n
    assert (used == counts).all()
    assert sum(times for _, times in plan) <= counts @ np.arange(101) // 100 + 2


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 85, 256), (5, 80, 4)])
def test_near_copy_groups_equal_brute_force(docs, empty, monkeypatch, words, percent, block):
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", block)
    sets = {}
    for doc_id, text, *_ in ROWS:
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, own in sets.items():
            for b, other in sets.items():
                if own and other and 100 * len(own & other) >= percent * len(own | other):
                    group[a] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    rows = near_copies.group_near_copies(docs, words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert near_copies.group_near_copies(empty).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, **{i: 100 for i in range(100, 160)}}


def test_top_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 100)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    draw = np.random.default_rng(2)
    points = [*draw.normal(0, 0.2, (300, 6)).round(2).tolist(), *[[0.5] * 6] * 60]  # many equal vectors
    odd = [(900, None), (901, [None] + [0.1] * 5), (902, [float("nan")] * 6), (903, [float("inf")] * 6)]
    table = spark.createDataFrame([*enumerate(points), *odd], "vec_id long, embedding array<float>")
    whole = nearest.whole_vectors(table)
    got = nearest.top_matches(whole, whole.where("vec_id % 20 = 0")).collect()
    exact = np.floor(np.array(points, np.float32).astype(float) * 256).astype(int)
    expected = set()
    for query in range(0, len(points), 20):
        best = sorted((-int(exact[query] @ other), i) for i, other in enumerate(exact) if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in got} == expected
    assert nearest.top_matches(whole.limit(0), whole).count() == 0


def test_language_of_held_out_texts(spark, docs, empty):
    draw = random.Random(1)
    syllables = {"aa": ["the", "ing", "wh", "er"], "bb": ["ich", "ung", "ö", "sch"]}  # two made-up languages
    rows = [
        (i, " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(draw.randint(5, 150))), lang)
        for i, lang in enumerate(["aa", "bb"] * 150)
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language_id.train_network(table.where(~language_id.is_held_out()))
    judged = language_id.identify(table.where(language_id.is_held_out()), network).collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.95 * len(judged) > 0
    odd = {r.doc_id: r for r in language_id.identify(docs, network).collect()}
    texts = {i: text for i, text, *_ in ROWS}
    assert {i for i, r in odd.items() if r.lang_pred == "und"} == {i for i, t in texts.items() if not re.search(r"[^\W\d_]", t or "")}
    assert all(0 <= r.score <= 1 for r in odd.values())
    assert language_id.train_network(empty) is None and language_id.identify(empty, None).count() == 0


def test_a_rare_language_is_in_the_training_sample(spark):
    rows = spark.range(20000).select(
        F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.when(F.col("id") % 5000 == 7, "rare").otherwise("common").alias("lang")
    )
    assert language_id.train_network(rows, sample_rows=100).languages == ["common", "rare"]
    assert language_id.rows_for_each([4, 19996], 100) == 96 and language_id.rows_for_each([3, 5], 100) == 5


def test_pseudonyms_keep_format_and_links(spark, empty):
    # All personal data here is made up for the test.
    texts = [
        "card 4111 1111 1111 1111, born 1984-02-29, call +1 (212) 555-0123 or mail ann.b7@mail.example.com",
        "again 4111-1111-1111-1111 and 29.02.1984; SSN 123-45-6789; host 10.0.0.7; GB82 WEST 1234 5698 7654 32",
        "not personal: 4111111111111112, 2023-02-30, version 1.2.3, 999.1.1.1, page 12/13",
        'token = "0123456789abcdef0123"',
        None,
        "",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in pseudonyms.pseudonymize(table, "key").collect()}
    kinds = [[x.kind for x in rows[i].personal_data] for i in range(6)]
    assert kinds[0] == ["card", "date", "phone", "email"] and kinds[2] == kinds[4] == kinds[5] == []
    assert kinds[1] == ["card", "date", "social security", "ip address", "iban"] and kinds[3] == ["credential"]
    assert [rows[i].text for i in (2, 4, 5)] == [texts[2], None, ""]
    for i in (0, 1, 3):
        assert not any(texts[i][x.start : x.start + x.length] in rows[i].text for x in rows[i].personal_data)
    cards = [re.sub(r"\D", "", re.search(r"\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{4}", rows[i].text)[0]) for i in (0, 1)]
    assert cards[0] == cards[1] and pseudonyms.luhn_digit(cards[0][:-1]) == cards[0][-1]
    year, month, day = re.search(r"(\d{4})-(\d\d)-(\d\d)", rows[0].text).groups()
    assert f"{day}.{month}.{year}" in rows[1].text or f"{month}.{day}.{year}" in rows[1].text
    assert sorted(pseudonyms.feistel(i, 1000, b"k") for i in range(1000)) == list(range(1000))
    assert pseudonyms.pseudonymize(empty, "key").count() == 0


@pytest.mark.parametrize(
    ("before", "value", "after"),
    [
        ("", "4111 1111 1111 1111", " 12/27"),
        ("", "4111 1111 1111 1111", " 123"),
        ("", "4111-1111-1111-1111", " 12-27 123"),
        ("", "4111111111111111", " 12/27"),
        ("", "3782 822463 10005", " 1234"),
        ("3 ", "4111 1111 1111 1111", ""),
        ("3100 ", "4111 1111 1111 1111", " 7"),
        ("", "BE68 5390 0754 7034", " 2024"),
    ],
)
def test_values_beside_other_numbers_are_replaced(before, value, after):
    # Card and account numbers are well-known test numbers, the rest is made up for the test.
    text, spans = pseudonyms.Pseudonymizer("key").replace(before + value + after)
    assert [(x["start"], x["length"]) for x in spans] == [(len(before), len(value))]
    assert text.startswith(before) and text.endswith(after) and value not in text
    assert text[len(before) :][: len(value)] == pseudonyms.Pseudonymizer("key").replace(value)[0]


def test_many_values_in_one_text_are_replaced_as_each_alone():
    """Made-up addresses and dates, in a number that would take minutes if each were compared with all others."""
    values = [f"10.{i // 60_000}.{i // 250 % 240}.{i % 250}" if i % 3 else f"20{i % 90 + 10}-0{i % 9 + 1}-1{i % 10}" for i in range(100_000)]
    pseudonymizer = pseudonyms.Pseudonymizer("key")
    text, spans = pseudonymizer.replace(" and ".join(values))
    new = text.split(" and ")
    assert len(spans) == len(new) == len(values)
    assert all(pseudonymizer.replace(values[i])[0] == new[i] for i in range(0, len(values), 997))


def test_license_notices_with_places(spark, empty):
    mit = next(text for name, text in licenses.TEMPLATES if name == "MIT" and len(text) > 200)
    texts = [
        "é some code. Released under the MIT License. More text",
        "head " + mit.upper().replace("SOFTWARE WITHOUT", "program without") + " tail",
        "Licensed under the Apache License, Version 2.0\nLicensed under CC BY-NC 4.0",
        "a license is a permission to use software under terms",
        None,
        "",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted((r.doc_id, r.start, r.license, r.length, r.coverage) for r in licenses.find_licenses(table).collect())
    assert [(i, name) for i, _, name, _, _ in got] == [(0, "MIT"), (1, "MIT"), (2, "Apache-2.0"), (2, "CC-BY-NC-4.0")]
    assert texts[0][got[0][1] :][: got[0][3]] == "Released under the MIT License"
    assert 0.9 < got[1][4] < 1 and got[1][1] == 5
    assert licenses.find_licenses(empty).count() == 0


def test_short_notices_are_found_wherever_they_stand():
    texts = [" ".join(["word"] * (i % 7) + [f"w{i}", f"All rights reserved. x{i}", f"y{i} z{i}"]) for i in range(60)]
    found = list(licenses.TemplateIndex(licenses.TEMPLATES).scan(pa.array(texts)))
    assert [(row, name, texts[row][start:stop]) for row, name, _, start, stop in found] == [
        (i, "All rights reserved", "All rights reserved") for i in range(60)
    ]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("This work is licensed under the GNU General Public License, version 2", "GPL-2.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 3", "LGPL-3.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
        ("This work is licensed under the GNU Affero General Public License, version 3", "AGPL-3.0"),
        ("Licensed under CC BY-NC-ND 4.0", "CC-BY-NC-ND-4.0"),
        ("Licensed under CC BY-NC-SA 3.0", "CC-BY-NC-SA-3.0"),
        ("Licensed under CC BY 2.0", "CC-BY-2.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "CC-BY-SA-4.0"),
        ("Licensed under the Apache License, Version 1.1", "Apache-1.1"),
        ("released under the GPLv2", "GPL-2.0"),
        ("This work is licensed under the GNU Invented General Public License, version 3", None),
    ],
)
def test_related_licenses_are_told_apart(text, expected):
    found = list(licenses.TemplateIndex(licenses.TEMPLATES).scan(pa.array([f"Some words. {text} and more"])))
    assert [name for _, name, *_ in found] == ([expected] if expected else [])


def test_whole_license_texts_are_named_with_their_full_span(spark):
    plain = {name: plain_text(name) for name in licenses.WHOLE_TEXTS}
    texts = [f"file header\n{text}\nprogram text" for text in plain.values()]
    opening = plain["MIT"][: plain["MIT"].index(", and to permit")]
    other = plain["GPL-3.0"].replace("GNU GENERAL PUBLIC LICENSE\n", "GNU AFFERO GENERAL PUBLIC LICENSE\n")
    table = spark.createDataFrame(list(enumerate([*texts, opening, other])), "doc_id long, text string")
    rows = licenses.find_licenses(table).collect()
    whole = {r.doc_id: r for r in rows if r.length > 0.9 * len(texts[r.doc_id % len(texts)])}
    assert [whole[i].license for i in range(len(texts))] == list(plain)
    assert all(whole[i].coverage > 0.99 for i in range(len(texts)))
    assert [(r.license, r.coverage < 0.5) for r in rows if r.doc_id == len(texts)] == [("MIT", True)]
    assert len(texts) + 1 not in whole


def plain_text(name: str) -> str:
    return licenses.whole_text(name).replace("{?", "").replace("}", "")


def test_license_texts_without_their_beginning_keep_their_name():
    names = list(licenses.WHOLE_TEXTS)
    cut = [plain_text(name)[len(plain_text(name)) // 20 :] for name in names]
    found = list(licenses.TemplateIndex(licenses.TEMPLATES).scan(pa.array(cut)))
    assert [(row, name) for row, name, *_ in found] == list(enumerate(names))


def test_identifier_tags():
    tags = ["MIT", "MIT-0", "Apache-2.0", "GPL-2.0-or-later", "CC-BY-NC-4.0", "LGPL-2.1"]
    texts = pa.array([f"// SPDX-License-Identifier: {tag}\nint x;" for tag in tags])
    found = [name for _, name, *_ in licenses.TemplateIndex(licenses.TEMPLATES).scan(texts)]
    assert found == ["MIT", "MIT-0", "Apache-2.0", "GPL-2.0", "CC-BY-NC-4.0", "LGPL-2.1"]


def longest_common(a: list, b: list) -> int:
    """Length of the longest common subsequence, from the whole table."""
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


@pytest.mark.parametrize("seed", range(4))
def test_coverage_equals_the_full_alignment_with_every_template(seed):
    """Edited license texts: the named license is the one with the most words in common, with that many words."""
    draw = random.Random(seed)
    names = ["0BSD", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "ISC", "MIT", "MIT-0"]
    templates = [(name, plain_text(name)) for name in names]
    index = licenses.TemplateIndex(templates)
    words = [licenses._hashes(text).tolist() for _, text in templates]
    for name, text in templates:
        edited = [f"odd{i}" if draw.random() < 0.04 else word for i, word in enumerate(text.split())]
        place = draw.randrange(20, len(edited) - 20)  # words cut off by an insertion near an end are not looked for
        edited[place:place] = [f"new{i}" for i in range(20)]
        edited = " ".join(edited)
        common = [longest_common(template, licenses._hashes(edited).tolist()) for template in words]
        best = max(range(len(names)), key=lambda i: (common[i], common[i] / len(words[i])))
        (found,) = index.scan(pa.array([edited]))
        assert found[1] == names[best] == name
        assert found[2] * len(words[best]) == pytest.approx(common[best], abs=2)  # chance matches at the ends do not count


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes]), pa.array([batch.num_rows])], ["bytes", "rows"])

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), F.lit(1 << 20)).alias("text"))
    found = materialize(texts.mapInArrow(sizes, "bytes long, rows long")).collect()
    assert sum(row["rows"] for row in found) == 40
    assert max(row["bytes"] for row in found) <= BATCH_BYTES + (2 << 20)
    assert spark.conf.get(setting) == before


def test_packing_keeps_tokens_out_of_python(spark, capsys):
    pieces = spark.createDataFrame([(1, 3, b"abc"), (2, 5, b"defgh")], "doc_id long, length long, token_ids binary")
    packed = packing.pack(pieces, capacity=8)
    assert sorted((row["length"], bytes(row["token_ids"])) for row in packed.collect()) == [(3, b"abc"), (5, b"defgh")]
    packed.explain()
    plan = capsys.readouterr().out
    sent = re.findall(r"ArrowEvalPython \[(placed\(.*?\))", plan)
    assert sent and not any("token_ids" in columns for columns in sent) and "MapInArrow" not in plan


def test_tokenizer_folder_is_named_by_the_environment():
    assert os.path.dirname(tokenizer_file("x")) == os.environ["TOKENIZER_DIR"].rstrip("/")
