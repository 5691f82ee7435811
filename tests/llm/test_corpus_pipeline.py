"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random
import zlib

import corpus_pipeline


def test_pipeline_keeps_clean_documents_and_packs_them(spark, tmp_path):
    draw = random.Random(3)
    syllables = {"en": ["the", "ing", "wh", "er", "st"], "de": ["ich", "ung", "ö", "sch", "ver"]}
    rows = [
        (i, " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(80)), lang, f"s{i % 3}")
        for i, lang in enumerate(["en", "de"] * 60)
    ]
    rows += [(200, rows[0][1], "en", "s0"), (201, rows[1][1] + " more", "de", "s1"), (202, "12 34", None, "s1"), (203, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    stages, table = {}, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, str(tmp_path))
        assert table.columns == docs.columns
        stages[name] = {r.doc_id for r in table.collect()}
    clean = set(range(120))
    assert stages["language"] == clean | {200, 201}
    assert stages["exact copies"] == clean - {0} | {200, 201}
    assert stages["near copies"] == clean - {0} | {200}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == stages["source mix"]


def test_documents_without_any_language_label_are_kept(spark, tmp_path):
    texts = ["one text", "ein anderer", "漢字", "12 34", "", None]
    docs = spark.createDataFrame([(i, text, None, "s") for i, text in enumerate(texts)], "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.known_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1, 2]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 1, 2}
    assert all(len(r.token_ids) == 4 * r.length and zlib.crc32(r.token_ids) == r.ids_crc32 for r in packed)
