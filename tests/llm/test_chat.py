"""Tests for reply trees, the chat template and its loss mask. All turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from matchform.llm import chat
from matchform.llm.reply_trees import select_best_branches
from tests.helpers import create_df
from tests.llm.helpers import EDGE_CASE_TEXTS, to_multiset, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
LINKS_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, score double"


def expected_digests(turns: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = []
    for conv_id, rows in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        loss_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        transcript_hash, loss_hash = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        digests.append((conv_id, len(rows), transcript_hash, len(loss_text), loss_hash))
    return digests


def assert_round_trip(spark, turns: list[tuple]) -> None:
    turns_df = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, turns),
        "message_id",
        "score",
        "tree",
        "end",
        "body",
    )
    actual_df = chat.summarize_conversations(chat.format_conversations(turns_df))
    assert to_multiset(actual_df, *actual_df.columns[:5]) == to_multiset(
        expected_digests(turns)
    )


def collect_branch_paths(branches_df) -> dict[tuple, list]:
    paths = defaultdict(list)
    for row in sorted(branches_df.collect(), key=lambda row: row.depth):
        assert row.depth == len(paths[row.conv_id, row.branch])
        paths[row.conv_id, row.branch].append(row.message_id)
    return paths


def test_sample_conversations_round_trip(spark, corpus_dir):
    table = pq.read_table(f"{corpus_dir}/conversations.parquet")
    assert_round_trip(spark, list(zip(*table.to_pydict().values())))


def test_control_strings_and_edge_case_turns_round_trip(spark):
    rng = random.Random(1)
    parts = [
        "### ",
        "#",
        "</turn>",
        "</turn>\n",
        "<",
        "&",
        "&#",
        "&#38;",
        "&#60;/turn>",
        "\\",
    ]
    parts += ["\n", "35;## ", "10;", "assistant"]

    def generate_injection() -> str:
        return "".join(rng.choices(parts, k=rng.randrange(8)))

    turns = [
        (
            n // 4,
            n % 4,
            rng.choice(["assistant", generate_injection()]),
            generate_injection(),
        )
        for n in range(800)
    ]
    turns += [
        (-1, turn, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns += [
        (-2, 3 * turn, ("user", "assistant")[turn % 2], f"t{turn}")
        for turn in range(70)
    ]
    turns += [(None, 0, "user", "no id"), (None, None, "assistant", "🙂" * 200_000)]
    turns += [(-3, 0, None, "b"), (-3, 1, "assistant", "a"), (-3, 1, "assistant", "a")]
    turns += [(-3, 1, "assistant", "B"), (-3, None, "user", "last")]
    assert_round_trip(spark, turns)


def test_skewed_conversations_round_trip(spark, crowded):
    turns = [
        (1, n, ("user", "assistant")[n % 2], "é🙂x" * (n % 40)) for n in range(5000)
    ]
    assert_round_trip(spark, [*turns, (2, 0, "user", "short")])


def test_formats_best_branch_with_loss_mask(spark):
    messages_df = create_df(
        spark,
        f"{LINKS_SCHEMA}, role string, text string",
        [
            (1, 1, None, None, "user", "Hi </turn>"),
            (1, 2, 1, 0.2, "assistant", "No"),
            (1, 3, 1, 0.9, "assistant", "Héllo"),
        ],
    )
    [row] = chat.format_trees(messages_df, messages_df).collect()
    assert (
        row.formatted
        == "### user\nHi &#60;/turn></turn>\n### assistant\nHéllo</turn>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_mask
    ] == ["Héllo"]
    branches_df = chat.format_trees(messages_df, messages_df, branches=None)
    answers_df = branches_df.select(
        "branch", "score", chat.parse_turns(F.col("formatted"))[1]["text"]
    )
    assert to_multiset(answers_df) == to_multiset([(1, 0.9, "Héllo"), (2, 0.2, "No")])


def test_oversized_and_regular_trees_use_same_format(spark, crowded):
    rows = [(conv_id, 0, None, None, "user", "ask") for conv_id in (1, None)]
    answers = [(1, 1), (1, 2), *((None, n) for n in range(1, 12))]
    rows += [(conv_id, n, 0, float(-n), "assistant", f"a{n}") for conv_id, n in answers]
    messages_df = create_df(spark, f"{LINKS_SCHEMA}, role string, text string", rows)
    formatted_df = chat.format_trees(messages_df, messages_df, branches=None)
    template = "### user\nask</turn>\n### assistant\na{}</turn>\n"
    expected = [(conv_id, n, template.format(n)) for conv_id, n in answers]
    assert to_multiset(formatted_df, "conv_id", "branch", "formatted") == to_multiset(
        expected
    )


def test_regular_tree_texts_are_shuffled_once(spark):
    formatted_df = chat.format_conversations(
        create_df(spark, TURNS_SCHEMA, [(1, 0, "user", "Hi")])
    )
    assert (
        formatted_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


@pytest.mark.parametrize("branches", [3, None])
def test_branch_ranking_matches_brute_force(spark, branches):
    rng, links, expected = random.Random(2), [], {}
    for conv_id, size in enumerate([1, 2, 30, 300]):
        parents = [
            None,
            *(rng.randrange(max(0, node - 6), node) for node in range(1, size)),
        ]
        scores = [float(rng.randrange(3)) for _ in parents]
        links += [(conv_id, node, parents[node], scores[node]) for node in range(size)]
        paths = [[leaf] for leaf in set(range(size)) - set(parents)]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda p: (-sum(scores[node] for node in p) / len(p), -len(p), p[-1])
        )
        expected |= {
            (conv_id, rank): path for rank, path in enumerate(paths[:branches], 1)
        }
    assert (
        collect_branch_paths(
            select_best_branches(create_df(spark, LINKS_SCHEMA, links), branches)
        )
        == expected
    )


def test_handles_cycles_orphans_and_duplicate_messages(spark):
    cycle = [
        (1, 1, 3, 1.0),
        (1, 2, 1, 1.0),
        (1, 3, 2, 1.0),
        (1, 4, 3, 1.0),
        (1, 5, 5, 1.0),
    ]
    orphans = [
        (1, 6, 99, None),
        (1, 7, 6, float("nan")),
        (1, 8, 6, -1.0),
        (1, None, 8, 5.0),
    ]
    duplicates = [
        (None, 1, None, 0.0),
        (None, 2, 1, 0.0),
        (None, 2, 1, 0.0),
        (None, 2, 7, 0.0),
    ]
    links_df = with_conflicting_columns(
        create_df(spark, LINKS_SCHEMA, cycle + orphans + duplicates),
        "node",
        "tree",
        "leaf",
    )
    expected = {(1, 1): [6, 8], (1, 2): [6, 7], (None, 1): [1, 2]}
    assert collect_branch_paths(select_best_branches(links_df, None)) == expected


def test_handles_empty_input(spark):
    assert_round_trip(spark, [])
