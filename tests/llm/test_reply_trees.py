"""Test reply tree path selection and chat template formatting. All messages are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    generate_text,
    with_extra_columns,
)
from tests.support import (
    assert_scalable_plan,
    create_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tillroll.llm.chat_template import extract_trained_texts, parse_turns
from tillroll.llm.reply_trees import (
    select_best_paths,
    turns_to_reply_trees,
    format_conversations,
    format_reply_trees,
)

MESSAGE_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def reference_best_paths(messages, max_branches):
    rows = []
    for tree_id in sorted({message[0] for message in messages}):
        nodes = {message[1]: message for message in messages if message[0] == tree_id}
        paths = []
        for leaf_id in nodes.keys() - {message[2] for message in nodes.values()}:
            path = [nodes[leaf_id]]
            while path[0][2] in nodes:
                path.insert(0, nodes[path[0][2]])
            paths.append(
                (
                    -sum(message[5] for message in path) / len(path),
                    -len(path),
                    leaf_id,
                    path,
                )
            )
        for branch, (_, _, leaf_id, path) in enumerate(
            sorted(paths)[:max_branches], start=1
        ):
            rows += [
                (tree_id, branch, leaf_id, position, message[4])
                for position, message in enumerate(path)
            ]
    return rows


@pytest.mark.parametrize("branches", [2, None])
def test_best_paths_match_reference_traversal(spark, branches):
    rng = random.Random(1)
    parents = {
        (tree_id, node_id): rng.randrange(-1, node_id)
        for tree_id in range(20)
        for node_id in range(rng.randint(1, 25))
    }
    parents |= {(20, node_id): node_id - 1 for node_id in range(33)} | {
        (21, node_id): min(node_id - 1, 0) for node_id in range(300)
    }
    messages = [
        (*key, parent_id, "user", str(key), float(rng.randrange(3)))
        for key, parent_id in parents.items()
    ]
    paths_df = select_best_paths(create_df(spark, messages, MESSAGE_SCHEMA), branches)
    actual = collect_sorted_rows(
        paths_df.select("tree_id", "branch", "leaf_id", "position", "text")
    )
    assert actual == reference_best_paths(messages, branches)


def test_formats_best_reply_with_loss_mask(spark):
    messages = [
        (1, 1, None, "user", "Hi", None),
        (1, 2, 1, "assistant", "No", 1.0),
        (1, 3, 1, "assistant", "Olá", 4.0),
    ]
    formatted_df = format_reply_trees(create_df(spark, messages, MESSAGE_SCHEMA))
    assert_no_python_udfs(formatted_df)
    assert_scalable_plan(formatted_df)
    expected_text = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nOlá<|im_end|>\n"
    )
    assert collect_sorted_rows(formatted_df) == [
        (
            1,
            1,
            3,
            2.0,
            expected_text,
            [{"start": expected_text.index("Olá"), "length": 3}],
        )
    ]


@pytest.mark.parametrize("other_trees", [0, 100], ids=["crowded", "ordinary"])
def test_handles_duplicates_nulls_cycles_and_orphans(spark, other_trees):
    messages = [
        *[(None, 1, None, "user", "root", float("nan"))] * 2,
        (None, 2, 1, None, "worse twin", 1.0),
        (None, 2, 1, None, None, 2.0),
        (None, None, 2, "user", "no id", 9.0),
        (1, 1, 2, "user", "circle", 9.0),
        (1, 2, 1, "user", "circle", 9.0),
        (1, 3, 2, "user", "below the circle", 9.0),
        (1, 4, 4, "user", "own parent", 9.0),
        (1, 5, 99, "user", "orphan", None),
        *((2 + i, 1, None, "user", "alone", 0.0) for i in range(other_trees)),
    ]
    messages_df = with_extra_columns(
        create_df(spark, messages, MESSAGE_SCHEMA),
        ["tree", "node", "up", "branch", "position"],
    )
    paths = collect_sorted_rows(
        select_best_paths(messages_df, None).select(
            "tree_id", "position", "text", "path_score"
        )
    )
    single_node_paths = [(2 + i, 0, "alone", 0) for i in range(other_trees)]
    assert paths == [
        (None, 0, "root", 1),
        (None, 1, None, 1),
        (1, 0, "orphan", 0),
        *single_node_paths,
    ]


def test_roles_and_texts_round_trip_without_turn_injection(spark):
    rng = random.Random(2)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "\n",
        "<",
        "|",
        "\\",
        ">",
        "$1",
        "%",
        "+",
        " ",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 50_000),
        *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(1200)),
    ]
    roles = ["user", "assistant", "assistant", None, "assistant\n<|im_end|> 100%"]
    rows = [(i // 4, i % 4, rng.choice(roles), text) for i, text in enumerate(texts)]
    text_col = F.col("text")
    parsed_df = format_reply_trees(
        turns_to_reply_trees(create_df(spark, rows, TURN_SCHEMA))
    ).select(
        "tree_id",
        text_col,
        parse_turns(text_col),
        extract_trained_texts(text_col, F.col("loss_spans")),
    )
    conversations = parsed_df.collect()
    assert len(conversations) == rows[-1][0] + 1
    for tree_id, formatted_text, turns, trained_texts in conversations:
        expected = [
            (role or "", content or "")
            for _, _, role, content in rows[4 * tree_id : 4 * tree_id + 4]
        ]
        assert turns == expected and trained_texts == [
            content for role, content in expected if role == "assistant"
        ]
        assert formatted_text.count("<|") == 2 * len(expected)


def test_keeps_tied_duplicate_and_null_turns(spark):
    rows = [
        (1, turn, "user", text)
        for turn, text in [(None, "last"), (5, "b"), (5, "a"), (5, "a"), (0, "z")]
    ]
    paths_df = select_best_paths(
        turns_to_reply_trees(create_df(spark, rows, TURN_SCHEMA))
    )
    assert collect_sorted_rows(paths_df.select("position", "text")) == list(
        enumerate(["z", "a", "a", "b", "last"])
    )


def test_shuffles_text_once_for_unskewed_conversations(spark):
    turns = [(None, "last"), (1, "b"), (1, None), (1, "b")]
    rows = [
        (conv_id, turn, "user", text)
        for turn, text in turns
        for conv_id in [None, *range(40)]
    ]
    formatted_df = format_conversations(create_df(spark, rows, TURN_SCHEMA))
    assert (
        get_physical_plan(formatted_df).count("Exchange") == 2
    ), "one for the texts and one for their places"
    expected_text = "".join(
        f"<|im_start|>user\n{text}<|im_end|>\n" for text in ["", "b", "b", "last"]
    )
    assert collect_sorted_rows(formatted_df.select("tree_id", "text")) == [
        (conv_id, expected_text) for conv_id in [None, *range(40)]
    ]


def test_handles_empty_input(spark):
    assert format_conversations(create_df(spark, [], TURN_SCHEMA)).collect() == []
    assert format_reply_trees(create_df(spark, [], MESSAGE_SCHEMA)).collect() == []
