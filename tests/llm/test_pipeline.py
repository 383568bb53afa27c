"""Corpus pipeline tests. The low-quality texts and the credential are synthetic."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fundsieve.llm.frames import store
from fundsieve.llm.recipe import MIXTURE, TOKENIZER_FILE
from tests.helpers import to_multiset
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    add_conflicting_columns,
    words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(
    spark,
    data_dir: Path,
    texts: list[tuple[int | None, str | None]],
    labels: list[tuple[int, int]],
) -> str:
    rows = [
        (doc_id, text, "en" if doc_id else None, None, text and len(text) or 0)
        for doc_id, text in texts
    ]
    add_conflicting_columns(spark.createDataFrame(rows, SCHEMA), "epoch").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(12)
    high_quality = [generate_text(rng, 300) for _ in range(60)]
    low_quality = [f"{word}!! " * 200 for word in words(rng, 20)]
    texts = [
        *enumerate(high_quality + low_quality),
        *[
            (100, None),
            (101, ""),
            (102, high_quality[0]),
            (103, replace_random_words(rng, high_quality[1], 2)),
            (2, high_quality[2]),
        ],
        *[
            (104, generate_text(rng, 300) + " password=madeupvalue"),
            (105, generate_text(rng, 30_000)),
            (None, generate_text(rng, 300)),
        ],
    ]
    data_dir = write_corpus(
        spark, tmp_path, texts, [(n, int(n < 60)) for n in range(0, 80, 2)]
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], data_dir), "test"))
    raw, filtered, deduplicated, redacted, mixed, encoded = stage_dfs

    retained_ids = {(doc_id,): 1 for doc_id in (*range(60), 104, 105, None)}
    assert all(df.dtypes == raw.dtypes for df in stage_dfs[:-1])
    assert to_multiset(filtered, "doc_id") == retained_ids | {
        (2,): 2,
        (102,): 1,
        (103,): 1,
    }
    assert (
        to_multiset(deduplicated, "doc_id")
        == to_multiset(redacted, "doc_id")
        == retained_ids
    )
    ((doc_id, text, n_chars),) = to_multiset(
        redacted, "doc_id", "text", "n_chars"
    ) - to_multiset(deduplicated, "doc_id", "text", "n_chars")
    assert (doc_id, text[-9:], n_chars) == (104, " [SECRET]", len(text))
    assert (
        to_multiset(mixed).keys() <= to_multiset(redacted).keys()
        and max(to_multiset(mixed).values()) == MIXTURE.max_epochs
    )
    assert sum(
        len(text.split()) for (text,) in to_multiset(mixed, "text").elements()
    ) >= 0.75 * (62 * 300 + 30_000)

    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    expected = {
        doc_id: (tokenizer.encode(text).ids, True)
        for doc_id, text in to_multiset(mixed, "doc_id", "text")
    }
    assert {
        row.doc_id: (row.token_ids, row.round_trips) for row in encoded.collect()
    } == expected


@pytest.mark.parametrize("texts", [[], [(1, None)]])
def test_corpus_without_text_produces_no_tokens(spark, tmp_path, texts):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, [])
    ).isEmpty()
