"""Tests comparing graph reports against Python reference implementations. All users and IPs are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickweir.plans.ads.fraud import click_ring_core
from clickweir.plans.logins.reports import login_attack_clusters
from clickweir.plans.web import sql as web_sql
from clickweir.plans.web.navigation import page_importance
from tests.support import write_data_dir, add_seq, query, collect_tuples


def reference_connected_components(edges):
    adjacency = defaultdict(set)
    for user, ip in edges:
        adjacency[user].add(ip)
        adjacency[ip].add(user)
    rows = []
    while adjacency:
        component, frontier = set(), {next(iter(adjacency))}
        while frontier:
            component |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in adjacency.pop(node)
            } - component
        users = [node for node in component if isinstance(node, int)]
        rows += [
            (user, min(users), len(users), len(component) - len(users))
            for user in users
        ]
    return sorted(rows)


def reference_k_core(clicks):
    edges = {
        pair: count
        for pair, count in Counter(clicks).items()
        if count >= 3 and None not in pair
    }
    while True:
        user_degree, ad_degree = Counter(user for user, _ in edges), Counter(
            ad for _, ad in edges
        )
        remaining_edges = {
            (user, ad): count
            for (user, ad), count in edges.items()
            if user_degree[user] >= 3 and ad_degree[ad] >= 3
        }
        if remaining_edges == edges:
            return sorted(
                (
                    user,
                    user_degree[user],
                    sum(n for (src, _), n in edges.items() if src == user),
                )
                for user in user_degree
            )
        edges = remaining_edges


def reference_pagerank(transitions):
    pages = sorted({page for row in transitions for page in row[:2]})
    page_index = {page: i for i, page in enumerate(pages)}
    transition_matrix = np.zeros((len(pages), len(pages)))
    for source, target, _, probability in transitions:
        transition_matrix[page_index[target], page_index[source]] = probability
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / len(pages)
    return dict(
        zip(
            pages,
            np.linalg.solve(
                np.eye(len(pages)) - 0.85 * transition_matrix,
                np.full(len(pages), 0.15 / len(pages)),
            ),
        )
    )


def test_attack_clusters_handle_long_chain_and_high_degree_node(spark, tmp_path):
    chain_users = random.Random(5).sample(range(-50, 500), 60)
    edges = [
        (user, f"link-{i + offset}")
        for i, user in enumerate(chain_users)
        for offset in (0, 1)
    ]
    edges += [(user, "hub") for user in range(1000, 1100)] * 2 + [
        (2**40, "alone"),
        (2**40, "Alone"),
    ]
    ignored_rows = [
        (1000, "link-3", "success", 0),
        (None, "hub", "fail", 0),
        (1001, "", "fail", 0),
        (7000, None, "fail", 0),
    ]
    data_dir = write_data_dir(
        tmp_path,
        login_log=add_seq([(*edge, "fail", None) for edge in edges] + ignored_rows),
    )
    assert collect_tuples(
        login_attack_clusters(spark, data_dir)
    ) == reference_connected_components(edges)


def test_attack_clusters_match_reference_on_sample_logs(spark, sample_dir):
    failures_sql = "SELECT user_id, ip FROM login_log WHERE event_type = 'fail' AND ip <> '' AND user_id IS NOT NULL"
    assert collect_tuples(
        login_attack_clusters(spark, sample_dir)
    ) == reference_connected_components(query(sample_dir, failures_sql))


def test_click_ring_core_iteratively_prunes_low_degree_nodes(
    spark, tmp_path, as_if_large
):
    core_edges = [(user, ad) for user in (1, 2, 3) for ad in (1, 2, 3)]
    peripheral_edges = [
        (10 + i, 3 + i + offset) for i in range(8) for offset in range(3)
    ]
    leaf_edges = [(user, 1) for user in range(100, 140)]
    clicks = (
        (core_edges + peripheral_edges + leaf_edges + [(None, 1), (1, None)]) * 3
        + [(1, 1)]
        + [(4, ad) for ad in (1, 2, 3)] * 2
    )
    data_dir = write_data_dir(
        tmp_path, ad_click_log=add_seq([(*click, None, None, None) for click in clicks])
    )
    assert (
        collect_tuples(click_ring_core(spark, data_dir))
        == reference_k_core(clicks)
        == [(1, 3, 10), (2, 3, 9), (3, 3, 9)]
    )


def test_click_ring_core_matches_reference_on_sample_logs(spark, sample_dir):
    expected = reference_k_core(
        query(sample_dir, "SELECT user_id, ad_id FROM ad_click_log")
    )
    assert expected
    assert collect_tuples(click_ring_core(spark, sample_dir)) == expected


def test_page_importance_matches_reference_pagerank(spark, tmp_path, as_if_large):
    rng = random.Random(3)
    urls = rng.choices(
        ["/", "/", "/a", "/b?x=1", "/c", "/d#top", "/s.css", "", None], k=120
    ) + ["/dead-end"]
    requests = [
        ("192.0.2.1", "", ts, "GET", url) for ts, url in enumerate(["/way-in", *urls])
    ]
    data_dir = write_data_dir(
        tmp_path,
        access_log=add_seq(requests + [("192.0.2.2", "", 0, "GET", "/unlinked")]),
    )
    expected = reference_pagerank(query(data_dir, web_sql.PAGE_TRANSITIONS))
    assert dict(collect_tuples(page_importance(spark, data_dir))) == pytest.approx(
        expected, rel=1e-7
    )


@pytest.mark.parametrize(
    "report", [login_attack_clusters, click_ring_core, page_importance]
)
def test_empty_graph_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_data_dir(tmp_path)).collect() == []
