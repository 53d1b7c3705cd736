"""Tests for vendor entity resolution, PageRank and similarity joins against brute-force results."""

import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from outlay.operators import minhash
from outlay.operators.graph import connected_components
from outlay.queries import offices, get_query_sql
from tests import row_by_row as rules
from tests.helpers import make_df, run_sql, collect_sorted_tuples


def get_purchase_rows(tables: str) -> list[dict]:
    return [
        row
        for row in rules.expected_imported_rows(tables)
        if row["record_type"] == "DETAIL"
        and row["vendor_name"]
        and row["category"] != "PERSONNEL COMPENSATION"
    ]


def resolve_entities(rows: list[dict]) -> dict[str, frozenset]:
    """Map each vendor name to all names transitively linked by normalized name or vendor ID."""
    names_by_key = defaultdict(set)
    for row in rows:
        key = re.sub("[ ,.]+", " ", row["vendor_name"].encode().upper().decode()).strip(
            " "
        )
        names_by_key["key", re.sub(r" (INC|LLC|CO|CORP|LTD)\Z", "", key)].add(
            row["vendor_name"]
        )
        names_by_key["id", row["vendor_id"]].add(row["vendor_name"])
    groups = {row["vendor_name"]: frozenset([row["vendor_name"]]) for row in rows}
    for (_, match_key), names in names_by_key.items():
        if match_key:
            merged = frozenset().union(*(groups[name] for name in names))
            groups.update(dict.fromkeys(merged, merged))
    return groups


def expected_entities(tables: str) -> list[tuple]:
    rows = get_purchase_rows(tables)
    name_counts = Counter(row["vendor_name"] for row in rows)
    return sorted(
        (
            name,
            min(group),
            len(group),
            min(group, key=lambda alias: (-name_counts[alias], alias)),
        )
        for name, group in resolve_entities(rows).items()
    )


def expected_ranks(tables: str) -> list[dict]:
    edge_weights = Counter()
    for row in get_purchase_rows(tables):
        if row["organization"]:
            edge_weights[
                ("office", row["organization"]), ("vendor", row["vendor_name"])
            ] += row["amount"]
    adjacency = defaultdict(dict)
    for (office, vendor), weight in (+edge_weights).items():
        adjacency[office][vendor] = adjacency[vendor][office] = float(weight)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        score_per_dollar = {
            node: scores[node] / sum(adjacency[node].values()) for node in adjacency
        }
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85
            * sum(score_per_dollar[neighbor] * w for neighbor, w in neighbors.items())
            for node, neighbors in adjacency.items()
        }
    return [
        {
            "kind": kind,
            "name": name,
            "degree": len(adjacency[kind, name]),
            "score": score,
        }
        for (kind, name), score in scores.items()
    ]


def find_similar_pairs(sets: dict, threshold: Fraction) -> list[tuple]:
    pairs = (
        (a, b, sets[a] & sets[b], sets[a] | sets[b])
        for a, b in combinations(sorted(sets), 2)
    )
    return [
        (a, b, len(intersection) / len(union))
        for a, b, intersection, union in pairs
        if intersection and Fraction(len(intersection), len(union)) >= threshold
    ]


def test_connected_components_on_long_chain_star_and_self_loop(spark):
    chain, star = range(50_000), range(-1000, -10)
    edges = [*pairwise(chain), *((-500, leaf) for leaf in star)]
    labels = connected_components(make_df(spark, edges, "a int, b int"))
    groups = defaultdict(list)
    for node, component in collect_sorted_tuples(labels):
        groups[component].append(node)
    assert sorted(groups.values()) == [list(star), list(chain)]
    assert connected_components(make_df(spark, [(1, 1)], "a int, b int")).count() == 0


def test_candidate_pair_ratio_decreases_as_office_count_grows(
    spark, sample_tables, large_tables, monkeypatch
):
    candidate_ratios = []
    find_candidates = minhash.meeting_signatures

    def record_candidate_ratio(signatures, num_sets, banding):
        candidates = find_candidates(signatures, num_sets, banding)
        candidate_ratios.append(
            candidates.filter("a_id != b_id").count() / math.comb(num_sets, 2)
        )
        return candidates

    monkeypatch.setattr(minhash, "meeting_signatures", record_candidate_ratio)
    for tables in (sample_tables, large_tables):
        actual_pairs = set(
            collect_sorted_tuples(offices.similar_offices(spark, tables))
        )
        exact_pairs = set(
            zip(*run_sql(tables, get_query_sql("similar_offices")).to_pydict().values())
        )
        assert actual_pairs <= exact_pairs and len(actual_pairs) >= 0.98 * len(
            exact_pairs
        )
    assert candidate_ratios[1] < min(0.6 * candidate_ratios[0], 0.12)


def test_lsh_cost_per_pair_decreases_as_set_count_grows():
    costs = []
    for num_sets in (10**2, 10**4, 10**6):
        rows_per_band, num_bands, _ = minhash.Banding.choose(num_sets, 0.2, 0.01)
        costs.append(
            num_bands * (num_sets / math.comb(num_sets, 2) + 0.1**rows_per_band)
        )
    assert costs[0] > 2 * costs[1] > 4 * costs[2]
