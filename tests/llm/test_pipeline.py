"""End-to-end tests of the five pipeline stages on a synthetic corpus with injected defects."""

from pathlib import Path

import corpus_pipeline
from tests.llm.support import (
    BLANK_TEXTS,
    as_text,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import write_rows
from wardwatch.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, checkpoint_df

INSULTS = ["grumpf", "snärk", "blorp"]
QUESTION = prose("question", 25)
TOXIC, NEAR_COPY, COPY_OF_TOXIC, LEAK, SECRET, *BLANK = range(1000, 1008)


def write_corpus(
    data_dir: Path, docs: list[tuple], labels: list[tuple], benchmark: list[tuple]
) -> str:
    for dataset, rows in ((DOCUMENTS, docs), (LABELS, labels), (BENCHMARK, benchmark)):
        write_rows(Path(dataset.path(data_dir)), dataset, rows)
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = {
        doc_id: prose(doc_id, 200) + INSULTS * (doc_id % 4 == 0)
        for doc_id in range(200)
    }
    texts |= {
        TOXIC: prose(TOXIC, 200) + INSULTS,
        NEAR_COPY: replace_random_words(texts[1], 0, 2),
        COPY_OF_TOXIC: prose(TOXIC, 200),
        LEAK: prose(LEAK, 30_000) + QUESTION,
        SECRET: [*prose(SECRET, 200), "password=not-a-real-password"],
        None: prose(None, 200),
        **dict(zip(BLANK, BLANK_TEXTS)),
    }
    rows = [
        (doc_id, as_text(text), None, "web" if doc_id in range(170) else None, None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(200)]
    data_dir = write_corpus(
        tmp_path, [*rows, rows[2]], labels, [(0, as_text(QUESTION))]
    )

    docs, remaining_ids = DOCUMENTS.read(spark, data_dir), set(texts)
    dropped_ids_by_stage = [{*range(0, 200, 4), TOXIC}, {NEAR_COPY}, {LEAK}, set()]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = checkpoint_df(
            stage(
                spark,
                with_conflicting_columns(docs, "score", "kept", "secrets"),
                data_dir,
            )
        )
        remaining_ids -= dropped_ids
        assert docs.dtypes == DOCUMENTS.read(spark, data_dir).dtypes
        assert {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids
    assert docs.count() == len(remaining_ids)
    redacted = docs.filter(docs.doc_id == SECRET).first()
    assert redacted.text.endswith("password=[SECRET]") and redacted.n_chars == len(
        redacted.text
    )

    mixed_ids = [
        row.doc_id for row in corpus_pipeline.mix(spark, docs, data_dir).collect()
    ]
    assert set(mixed_ids) < remaining_ids - set(BLANK) and mixed_ids.count(SECRET) > 1


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).collect() == []
    )
