"""Test the corpus pipeline per stage and end to end. All toxic text and PII are synthetic."""

from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import generate_text, with_extra_columns
from tests.support import create_df, collect_sorted_rows
from tillroll.llm.pieces import TOKEN_ID_DTYPE
from tillroll.llm.queries import (
    PSEUDONYM_SECRET_CONF,
    PACKING_TOKENIZER,
    get_tokenizer_path,
)
from tillroll.sources.folders import materialise

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
EXTRA_COLUMNS = [
    "row",
    "matches",
    "pseudonyms",
    "fingerprint",
    "score",
    "length",
    "a.b",
]

pytestmark = pytest.mark.filterwarnings("ignore:.*anyone can undo")


@pytest.fixture
def folder(spark, tmp_path):
    create_df(
        spark, [(1, generate_text("leak", 30))], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(0, 120, 2)]
    create_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def table(spark, rows):
    full_rows = [
        (doc_id, text, None, None, len(text) if text else None) for doc_id, text in rows
    ]
    return with_extra_columns(
        create_df(spark, full_rows, DOCUMENT_SCHEMA), EXTRA_COLUMNS
    )


def test_each_stage_removes_only_expected_rows(spark, folder):
    rows = [
        (doc_id, generate_text(doc_id, 80) + " you idiot, vile scum" * (doc_id >= 100))
        for doc_id in range(120)
    ]
    long_text = generate_text("long", 60_000)
    rows += [
        (200, long_text),
        (201, f"{long_text} more"),
        (202, rows[0][1]),
        rows[1],
        (203, None),
        (204, ""),
    ]
    rows += [
        (300, f"{generate_text(300, 500)} {generate_text('leak', 30)}"),
        (400, "write to ann@example.org"),
        (None, generate_text(401, 20)),
    ]
    docs_df, expected_ids = table(spark, rows), [doc_id for doc_id, _ in rows]
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(100, 120), [201, 202, 1, 204], [300], []]
    ):
        input_df, docs_df = docs_df, materialise(stage(spark, docs_df, folder), name)
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert docs_df.dtypes == input_df.dtypes
        assert sorted(map(str, expected_ids)) == sorted(
            str(row.doc_id) for row in docs_df.collect()
        )
        assert [row.doc_id for row in docs_df.exceptAll(input_df).collect()] == [
            400
        ] * (name == "personal_data")
    assert {
        row.doc_id
        for row in corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect()
    } == set(expected_ids)


def test_recomputes_n_chars_after_pseudonymisation(spark, folder):
    docs_df = table(
        spark, [(doc_id, f"born 1 May {1950 + doc_id}") for doc_id in range(20)]
    )
    assert (
        corpus_pipeline.replace_personal_data(spark, docs_df, folder)
        .where("n_chars <> length(text)")
        .count()
        == 0
    )


def test_handles_empty_corpus(spark, folder):
    table(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, folder).collect() == []


def test_cli_writes_pseudonymised_shards_and_requires_secret_and_new_target(
    spark, folder, request
):
    rows = [
        (doc_id, f"{generate_text(doc_id, 80)} ann@example.org") for doc_id in range(40)
    ]
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    argv = ["--source", folder, "--target", f"{folder}/training", "--shards", "3"]
    with pytest.raises(ValueError, match=PSEUDONYM_SECRET_CONF):
        corpus_pipeline.main(argv)
    spark.conf.set(PSEUDONYM_SECRET_CONF, "made-up key")
    request.addfinalizer(lambda: spark.conf.unset(PSEUDONYM_SECRET_CONF))
    corpus_pipeline.main(argv)
    with pytest.raises(FileExistsError):
        corpus_pipeline.main(argv)

    sequences = spark.read.parquet(f"{folder}/training").collect()
    shard_sizes = Counter(sequence.shard for sequence in sequences)
    assert (
        sorted(shard_sizes) == [0, 1, 2]
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    assert sorted(
        doc_id for sequence in sequences for doc_id in sequence.doc_ids
    ) == list(range(40))
    token_ids = np.frombuffer(
        b"".join(sequence.ids for sequence in sequences), TOKEN_ID_DTYPE
    )
    text = Tokenizer.from_file(str(get_tokenizer_path(PACKING_TOKENIZER))).decode(
        token_ids.tolist()
    )
    assert (
        text.count("@") == 40
        and "ann@example.org" not in text
        and generate_text(7, 80) in text
    )


def test_runs_end_to_end_on_sample_corpus(spark, sample):
    packed_df = corpus_pipeline.run_pipeline(spark, sample)
    assert 700 < packed_df.select("doc_id").distinct().count() < 900
    assert max(
        collect_sorted_rows(
            packed_df.groupBy("sequence_id").sum("length").drop("sequence_id")
        )
    ) == (1024,)
