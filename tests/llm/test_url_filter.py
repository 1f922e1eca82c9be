import math
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgerwood.llm import url_filter as urls
from ledgerwood.llm.queries import URL_RULES
from tests.llm.corpus import table
from tests.support import sort_rows, collect_sorted

# Synthetic URLs, each with its expected host, path, rule and verdict.
CASES = [
    (
        "http://A.Example.NET/en/x?q=/de/",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net?x=/", "example.net", "", None, "allow"),
    ("https://casino.org/fr/#top", "casino.org", "/fr/", "org/fr/", "allow"),
    ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("x://É.internet/a://b", "É.internet", "/a://b", None, "allow"),
    ("http://luckybonus.com/", "luckybonus.com", "/", None, "block"),
    (
        "http://news.com/luckybonus/bonus",
        "news.com",
        "/luckybonus/bonus",
        None,
        "block",
    ),
    ("http://" + "news" * 500, "news" * 500, "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]
TRAINING = ["http://luckycasinobonus.com/"] * 10 + ["http://gardennews.com/roads"] * 30


def pages(spark, page_urls):
    return table(spark, "page_id long, url string", [(None, url) for url in page_urls])


@pytest.fixture(scope="module")
def word_counts(spark):
    html = "<p>Lucky bonus, garden news &amp; roads</p><script>var a='</p>' + luckybonus</script>"
    html_df = table(spark, "html string", [(html,)] * 20 + [(None,)])
    return urls.count_words(html_df.select(urls.strip_html().alias("text")))


@pytest.fixture(scope="module")
def model(spark, word_counts):
    tokenized_df = urls.tokenize_urls(pages(spark, TRAINING), word_counts)
    return urls.fit_naive_bayes(tokenized_df, urls.has_word())


@given(st.text("ab", min_size=1, max_size=8))
def test_viterbi_finds_minimum_cost_segmentation(text):
    word_costs = {"a": 4.0, "ab": 3.0, "bab": 5.5, "bb": 9.0}

    def compute_cost(words):
        return sum(
            min(word_costs.get(word, math.inf), 6 + len(word) * math.log(10))
            for word in words
        )

    spans = combinations(range(len(text) + 1), 2)
    arcs = [
        (start, end, word_costs[text[start:end]])
        for start, end in spans
        if text[start:end] in word_costs
    ]
    segmentations = (
        [text[start:end] for start, end in pairwise((0, *boundaries, len(text)))]
        for count in range(len(text))
        for boundaries in combinations(range(1, len(text)), count)
    )
    words = urls.viterbi(text, arcs, 6)
    assert "".join(words) == text and compute_cost(words) == pytest.approx(
        min(map(compute_cost, segmentations))
    )


def test_model_weights_are_smoothed_log_odds_of_segmented_words(model):
    counts = dict.fromkeys(("lucky", "casino", "bonus"), (10, 0)) | {"com": (10, 30)}
    counts |= dict.fromkeys(("garden", "news", "roads"), (0, 30))
    expected = {
        token: math.log((n_positive + 1) / 47 / ((n_negative + 1) / 127))
        for token, (n_positive, n_negative) in counts.items()
    }
    assert dict(model.weights.collect()) == pytest.approx(expected)
    assert model.prior == pytest.approx(math.log(11 / 31))


def test_uses_longest_matching_rule_and_falls_back_to_model(spark, word_counts, model):
    tokenized_df = urls.tokenize_urls(
        pages(spark, [case[0] for case in CASES]), word_counts
    )
    classified_df = urls.classify_urls(tokenized_df, model, URL_RULES)
    expected = sort_rows(case[1:] for case in CASES)
    assert collect_sorted(classified_df, "host", "path", "rule", "verdict") == expected
