"""All stages of the corpus pipeline on a small made-up table in which ids repeat or are missing."""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline


def made_up_documents() -> tuple[list[tuple], list[str]]:
    """Rows of ``documents``, and the texts of those that every stage has to keep."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    clean = [text(80) for _ in range(12)]
    rows = [(i, t) for i, t in enumerate(clean[:6])]
    # Clean rows share an id, or the lack of one, with each other and with rows that have to go.
    rows += [(100, clean[6]), (100, clean[7]), (100, "12 !"), (None, clean[8]), (None, clean[9]), (None, None), (None, "")]
    rows += [(200, clean[10]), (200, clean[0].upper()), (201, clean[11]), (201, clean[11])]
    shared = text(60)
    rows += [(300, f"{text(30)} {shared} {text(30)}"), (301, f"{text(30)} {shared} {text(30)}")]
    return [(i, t, "xx", "made up", len(t or "")) for i, t in rows], clean


def test_all_stages_keep_clean_rows(spark):
    rows, clean = made_up_documents()
    folder = tempfile.mkdtemp(prefix="carecost-pipeline-")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = sorted(r.text.lower() for r in docs.collect() if r.text)
        assert set(clean) <= set(kept[name]), name
    assert len(kept["language"]) == 16 and len(kept["exact duplicates"]) == len(kept["near duplicates"]) == 14
    lengths = sorted(len(text.split()) for text in kept["repeated passages"])
    assert lengths == [60] + [80] * 12 + [120]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert len(packed) == 14 and len({r.sequence_id for r in packed}) == 1
    assert corpus_pipeline.run(spark, folder).count() == 14
