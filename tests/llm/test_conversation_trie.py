"""Test the radix-tree-based trie against a brute-force prefix table. All chat turns are synthetic."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import length, lit

from halfstar.llm.conversation_trie import build_trie, add_end_digests
from halfstar.llm.radix_tree import RadixTree
from halfstar.session import create_small_df
from tests.compare import assert_rows_equal, rows_of
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def generate_conversations(
    count: int, max_turns: int, seed: int = 1
) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations, each a prefix of an earlier one plus zero or more random turns."""
    rng, conversations = random.Random(seed), [[]]
    choices = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "héllo 🎬"),
        ("us", "erhi"),
    ]
    while len(conversations) < count:
        prefix = rng.choice(conversations)[: rng.randint(0, max_turns)]
        conversations.append(
            (prefix + rng.choices(choices, k=rng.choice([0, 1, 2, 6])))[:max_turns]
        )
    return dict(zip(rng.sample(range(-50, 10**6), count), conversations))


def build_trie_df(spark, conversations, **options):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    turns_df = create_small_df(spark, rows, TURNS_SCHEMA).repartition(3)
    ids_df = create_small_df(spark, zip(conversations), "conv_id long")
    return add_end_digests(build_trie(turns_df, ids_df, **options)).drop("node_id")


@pytest.mark.parametrize(
    "segment_turns, turns_per_tree",
    [(1024, 10**5), (1024, 1), (1024, 40), (4, 25), (1, 10**5)],
)
def test_trie_is_independent_of_partitioning(
    spark, as_if_large, segment_turns, turns_per_tree
):
    conversations = generate_conversations(300, 13)
    options = {"segment_turns": segment_turns, "turns_per_tree": turns_per_tree}
    assert_rows_equal(
        build_trie_df(spark, conversations, **options),
        plain.build_trie_nodes(conversations),
    )


def test_handles_shared_prefix_many_duplicates_and_long_conversation(
    spark, as_if_large
):
    prefix = [("system", "Be brief.")]
    conversations = {
        7 * n: prefix + [("user", str(n))] * (n % 2) for n in range(12_000)
    }
    long_conv = prefix + [("user", str(n % 7)) for n in range(700)]
    conversations |= {
        1: long_conv,
        2: long_conv[:512],
        3: [*long_conv[:600], ("user", "x" * 10**6)],
    }
    assert_rows_equal(
        build_trie_df(spark, conversations, segment_turns=64),
        plain.build_trie_nodes(conversations),
    )


def test_handles_nulls_duplicate_rows_and_extra_columns(spark):
    rows = [
        (1, 0, None, "a"),
        (1, None, "user", None),
        (1, 5, "x", "b"),
        (1, 5, "x", "b"),
    ]
    rows += [(2, -9, "user", ""), (2, 0, "", "a"), (None, 0, "user", "lost")]
    rows += [(10 + n, 0, "user", text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    expected = {
        1: [("user", ""), ("", "a"), ("x", "b"), ("x", "b")],
        2: [("user", ""), ("", "a")],
    }
    expected |= {
        10 + n: [("user", text or "")] for n, text in enumerate(EDGE_CASE_TEXTS)
    }
    turns_df = with_clashing_columns(
        create_small_df(spark, rows, TURNS_SCHEMA)
    ).withColumn("layer", lit(7))
    assert_rows_equal(
        add_end_digests(build_trie(turns_df)).drop("node_id"),
        plain.build_trie_nodes(expected),
    )


def test_turn_number_ties_are_broken_deterministically(spark):
    rows = [
        (n, 0, "user", text)
        for n, texts in enumerate(["abc", "cba", "bca"])
        for text in texts
    ]
    trie = build_trie(
        create_small_df(spark, rows, TURNS_SCHEMA), tokens=length("text") * 10
    )
    expected = [(0, 3, 60), (1, 3, 60), (2, 3, 40), (3, 3, 20)]
    assert_rows_equal(trie.nodes.select("depth", "n_convs", "saved_tokens"), expected)
    end_nodes_df = trie.ends.join(trie.nodes.drop("conv_id"), "node_id")
    assert_rows_equal(end_nodes_df.select("conv_id", "depth"), [(0, 3), (1, 3), (2, 3)])


def test_empty_input_has_no_nodes_and_empty_conversations_have_only_root(spark):
    assert rows_of(build_trie_df(spark, {})) == []
    assert_rows_equal(
        build_trie_df(spark, {4: [], 10: []}), plain.build_trie_nodes({4: [], 10: []})
    )


@given(
    st.lists(
        st.binary(max_size=3) | st.text("ab", max_size=12).map(str.encode), max_size=200
    )
)
def test_radix_tree_has_nodes_only_where_keys_end_or_branch(keys):
    tree = RadixTree()
    for key in keys:
        tree.insert(key, key)
    edges = list(tree.bottom_up())
    child_counts = Counter(
        p[:-1] for p in {key[: n + 1] for key in keys for n in range(len(key))}
    )
    expected = {
        *keys,
        *(prefix for prefix, count in child_counts.items() if count > 1),
    } - {b""}
    assert sorted(node.key[: node.depth] for node, _ in edges) == sorted(expected)
    assert {node.value for node, _ in edges} - {None} == set(keys) - {b""}
    assert all(
        node.key.startswith(parent.key[: parent.depth]) for node, parent in edges
    )


def test_node_grows_through_all_four_layouts():
    tree = RadixTree()
    capacities = []
    insertion_order = random.Random(1).sample(range(256), 256)
    for count, byte in enumerate(insertion_order, 1):
        tree.insert(bytes([byte, 1]), None)
        tree.insert(bytes([byte]), byte)
        capacities.append(tree.root.layout.capacity)
        assert [child.value for child in tree.root.children()] == sorted(
            insertion_order[:count]
        )
    assert capacities == [4] * 4 + [16] * 12 + [48] * 32 + [256] * 208
