"""Test the quality classifier on held-out documents and the site priors on simulated hierarchical data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from matchspark.llm.quality_classifier import classify_quality
from matchspark.llm.site_priors import url_host, url_section, with_site_priors
from tests.llm.corpora import (
    as_gibberish,
    junk,
    prose,
    rows_of,
    with_conflicting_columns,
)

PAGES = "doc_id long, text string, url string"
LABELS = "doc_id long, quality int"


def run_classifier(spark, rows, labels, **options):
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, PAGES),
        "host",
        "path",
        "kept",
        "probability",
        "quality",
    )
    labels = spark.createDataFrame(labels, LABELS)
    return classify_quality(
        docs, labels, url_host("url"), url_section("url"), **options
    )


def test_classifies_held_out_documents_and_edge_cases(spark):
    rows = [
        (seed, prose(seed, 8 + seed % 150), f"https://h{seed % 5}.example/a/")
        for seed in range(400)
    ]
    rows += [
        (seed, junk(seed, 30 + seed % 90), f"https://h{seed % 5}.example/a/")
        for seed in range(400, 500)
    ]
    labels = [(seed, int(seed < 400)) for seed in range(0, 500, 3)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 0),
        (999, 0),
    ]
    good_rows = [
        (600, prose(0, 50_000), None),
        (None, prose(1, 40), "not a url"),
        rows[7],
    ]
    predictions = run_classifier(
        spark, [*rows, *good_rows, (601, None, None), (602, " \n", "")], labels
    )
    kept, dropped = (
        rows_of(predictions.where(col("kept") == value).select("doc_id"))
        for value in (True, False)
    )
    assert kept == {(doc_id,): 1 + (doc_id == 7) for doc_id in [*range(400), 600, None]}
    assert dropped == {(doc_id,): 1 for doc_id in [*range(400, 500), 601, 602]}


def test_site_prior_determines_prediction_for_ambiguous_text(spark):
    ambiguous_text = " ".join([prose(0, 40), junk(1, 20)])
    sites = {
        "https://good.example/a/": 0,
        "https://spam.example/a/": 1,
        "https://good.example/ads/": 1,
    }
    samples = [
        (url, seed, is_bad != (seed % 20 == 0))
        for url, is_bad in sites.items()
        for seed in range(80)
    ]
    rows = [
        (i, (junk if is_bad else prose)(seed, 60), url)
        for i, (url, seed, is_bad) in enumerate(samples)
    ]
    labels = [(i, int(not is_bad)) for i, (*_, is_bad) in enumerate(samples)] + [
        (500 + i, i % 2) for i in range(40)
    ]
    rows += [
        (500 + i, ambiguous_text, f"https://single{i}.example/") for i in range(40)
    ]
    rows += [
        (1000 + i, ambiguous_text, url)
        for i, url in enumerate([*sites, "https://new.example/"])
    ]
    good, spam, ads, unseen = (
        run_classifier(spark, rows, labels)
        .where("doc_id >= 1000")
        .orderBy("doc_id")
        .collect()
    )
    assert good.text_probability == spam.text_probability == pytest.approx(0.5, abs=0.1)
    assert good.kept and not spam.kept and not ads.kept
    assert good.probability > unseen.probability > spam.probability


@pytest.mark.usefixtures("nothing_is_small")
def test_priors_have_lower_error_than_raw_and_pooled_rates(spark):
    rng, rows = np.random.default_rng(0), []
    for host in range(150):
        host_rate = rng.beta(0.7 * 6, 0.3 * 6)
        for path in range(rng.integers(1, 6)):
            path_rate = rng.beta(host_rate * 15, (1 - host_rate) * 15)
            count = 3000 if host == path == 0 else rng.integers(2, 25)
            rows += [
                (host, path, path_rate, float(is_good))
                for is_good in rng.random(count) < path_rate
            ]
    docs = spark.createDataFrame(
        pd.DataFrame(rows, columns=["host", "path", "share", "good"])
    )
    priors = with_site_priors(docs, "good").toPandas()
    by_path = priors.groupby(["host", "path"]).good
    priors["raw"] = (by_path.transform("sum") - priors.good) / (
        by_path.transform("size") - 1
    )
    small = priors[by_path.transform("size") < 3000]
    large = priors[by_path.transform("size") == 3000]
    mse = {
        name: ((small[name] - small.share) ** 2).mean()
        for name in ("path_prior", "host_prior", "raw")
    }
    assert (
        mse["path_prior"] < 0.7 * mse["raw"]
        and mse["host_prior"] < 0.7 * small.share.var()
    )
    np.testing.assert_allclose(large.path_prior, large.raw, atol=0.005)


def test_distinguishes_gibberish_and_spam_from_similarly_structured_prose(spark):
    def make_spam(seed):
        words = prose(seed, 60).split()
        return " ".join(
            ["kalolo", "mimiba", "sunrika"][i % 3] if i % 7 == 3 else word
            for i, word in enumerate(words)
        )

    texts = [
        *(prose(seed, 60) for seed in range(400)),
        *map(make_spam, range(400, 500)),
    ]
    texts += [as_gibberish(prose(seed, 60)) for seed in range(500, 550)]
    labels = [(doc_id, int(doc_id < 400)) for doc_id in range(0, 500, 2)]
    predictions = run_classifier(
        spark, [(*row, None) for row in enumerate(texts)], labels
    )
    assert sorted(row.doc_id for row in predictions.where("kept").collect()) == list(
        range(400)
    )


def reference_priors(docs):
    """Yield each document's host and path priors, computed from group means instead of running sums."""

    def estimate_prior_strength(groups):
        between_ss = sum(
            (n * (means - np.average(means, weights=n)) ** 2).sum()
            for n, means in groups
        )
        dof = sum(len(n) - 1 for n, _ in groups)
        scale = sum(n.sum() - (n**2).sum() / n.sum() for n, _ in groups)
        return max(within_var * scale / (between_ss - within_var * dof), 1)

    by_path = docs.groupby(["host", "path"]).text_probability
    within_var = ((docs.text_probability - by_path.transform("mean")) ** 2).sum() / (
        len(docs) - by_path.ngroups
    )
    paths = by_path.agg(n="size", share="mean").reset_index()
    path_strength = estimate_prior_strength(
        [(group.n, group.share) for _, group in paths.groupby("host")]
    )
    paths["weight"] = 1 / (1 / paths.n + 1 / path_strength)
    hosts = [
        (group.weight.sum(), np.average(group.share, weights=group.weight))
        for _, group in paths.groupby("host")
    ]
    host_sizes, host_means = np.transpose(hosts)
    host_strength = estimate_prior_strength([(host_sizes, host_means)])
    global_mean = np.average(
        host_means, weights=host_sizes / (host_sizes + host_strength)
    )
    for i, doc in docs.iterrows():
        other_paths = paths[(paths.host == doc.host) & (paths.path != doc.path)]
        host_prior = np.average(
            [global_mean, *other_paths.share],
            weights=[host_strength, *other_paths.weight],
        )
        peer_probs = docs.text_probability[
            (docs.host == doc.host) & (docs.path == doc.path)
        ].drop(i)
        yield host_prior, (peer_probs.sum() + path_strength * host_prior) / (
            len(peer_probs) + path_strength
        )


def test_priors_and_posteriors_match_reference(spark):
    sites = [
        (host, path)
        for host in range(5)
        for path in range(3)
        for _ in range(10 + 7 * path)
    ]
    docs = pd.DataFrame(sites, columns=["host", "path"])
    is_good = (
        np.random.default_rng(0).random(len(docs))
        < 0.05 + 0.15 * docs.host + 0.15 * docs.path
    )
    urls = [f"https://h{host}.example/{path}/" for host, path in sites]
    rows = [
        (i, (prose if is_good[i] else junk)(i, 9), url) for i, url in enumerate(urls)
    ]
    predictions = (
        run_classifier(spark, rows, list(enumerate(map(int, is_good))))
        .orderBy("doc_id")
        .toPandas()
    )
    expected = list(
        reference_priors(docs.assign(text_probability=predictions.text_probability))
    )
    np.testing.assert_allclose(predictions[["host_prior", "path_prior"]], expected)
    odds = predictions[["probability", "text_probability", "path_prior"]].map(
        lambda p: p / (1 - p)
    )
    training_odds = is_good.sum() / (~is_good).sum()
    np.testing.assert_allclose(
        odds.probability,
        odds.path_prior * odds.text_probability / training_odds,
        rtol=1e-6,
    )


def test_treats_unlabelled_documents_as_positive_when_all_labels_are_negative(spark):
    rows = [
        (seed, (prose if seed < 100 else junk)(seed, 60), None) for seed in range(140)
    ]
    predictions = run_classifier(spark, rows, [(seed, 0) for seed in range(100, 136)])
    assert sorted(row.doc_id for row in predictions.where("kept").collect()) == list(
        range(100)
    )


def test_handles_insufficient_labels_threshold_boundary_and_empty_input(spark):
    rows = [(1, junk(1, 20), None), (2, "", None)]
    for labels, probability in (([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)):
        predictions = run_classifier(spark, rows, labels, min_probability=1).select(
            "doc_id", "probability", "kept"
        )
        assert rows_of(predictions) == {
            (1, probability, probability == 1): 1,
            (2, 0.0, False): 1,
        }
    assert run_classifier(spark, [], [(1, 0), (2, 1)]).isEmpty()
