"""Allow or block pages based on their URL.

Matching rules take precedence. Other URLs are classified by their tokens: a unigram model segments
concatenated words such as "casinobonus" with the Viterbi algorithm, and multinomial naive Bayes
scores the host and path tokens. Both models are DataFrames applied through joins, so neither has a
size limit.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwood.functions.names import ascii_lower
from ledgerwood.llm.documents import sanitize_text
from ledgerwood.llm.execution import Batches, Columns, map_batches, stored
from ledgerwood.operators.skew import salted_join
from ledgerwood.storage.tables import create_small_dataframe

# Keywords that indicate gambling, adult, drug-selling, advertising and fraud sites.
UNWANTED_WORDS = (
    *("bet", "bets", "betting", "casino", "gambling", "jackpot", "poker", "slots"),
    *("adult", "escort", "porn", "xxx"),
    *("pills", "steroids", "viagra"),
    *("ads", "adserver", "clickbait", "spam"),
    *("keygen", "malware", "phishing", "warez"),
)
_LETTERS_PATTERN = r"\p{L}+"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(</\1>|\z)|<[^<>]*>|&\w+;"
_MAX_WORD_LENGTH = 24
# An out-of-vocabulary word gets the probability of a word seen once, divided by 10 per letter.
_COST_PER_UNKNOWN_LETTER = math.log(10)
_SEED_WORD_FREQUENCY = 1e-4


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class NaiveBayes:
    """A model of the log odds of blocking: a prior plus an additive `weight` per `token`."""

    prior: float
    weights: DataFrame


def strip_html(html_column: str = "html") -> Column:
    """Remove HTML tags, scripts, styles and entities. Approximate, but enough for word counts."""
    return F.regexp_replace(sanitize_text(html_column), _MARKUP_PATTERN, " ")


def count_words(
    texts: DataFrame, seed_words: Sequence[str] = UNWANTED_WORDS
) -> DataFrame:
    """Build a unigram model (`word`, `count`) from `text`, treating seed words as frequent."""
    words = texts.select(F.explode(_extract_letter_runs(sanitize_text())).alias("word"))
    corpus_counts = stored(words.groupBy("word").count())
    seed_count = math.ceil(_total_word_count(corpus_counts) * _SEED_WORD_FREQUENCY)
    seed_rows = [{"word": word, "count": seed_count} for word in seed_words]
    combined_counts = corpus_counts.unionByName(
        create_small_dataframe(texts.sparkSession, "word string, count long", seed_rows)
    )
    return stored(combined_counts.groupBy("word").agg(F.max("count").alias("count")))


def tokenize_urls(pages: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return a unique `row` ID, page_id, host, path and segmented `tokens` for each input row.

    The host runs from the first "://" to the next "/", "?" or "#" and is ASCII-lowercased. The path
    continues up to "?" or "#". Null URLs and URLs without "://" get an empty host, path and token
    list. Null IDs and duplicate rows are preserved, other columns are ignored, and empty input
    produces empty output.
    """
    host, path = (
        F.regexp_extract(sanitize_text("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    urls = stored(
        pages.select(
            F.monotonically_increasing_id().alias("row"),
            "page_id",
            ascii_lower(host).alias("host"),
            path.alias("path"),
        )
    )
    names = _extract_letter_runs(F.concat_ws(" ", "host", "path"))
    exploded_names = urls.select("row", F.posexplode(names).alias("place", "name"))
    sorted_segments = F.sort_array(F.collect_list(F.struct("place", "words")))
    tokens = (
        salted_join(
            exploded_names,
            stored(segment(exploded_names, word_counts)),
            "inner",
            "name",
        )
        .groupBy("row")
        .agg(F.flatten(sorted_segments["words"]).alias("tokens"))
    )
    joined = urls.join(tokens, "row", "left")
    return stored(joined.withColumn("tokens", F.coalesce("tokens", F.array())))


def segment(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return the most likely segmentation of each distinct `name` into `words`."""
    log_total = math.log(_total_word_count(word_counts))
    distinct_names = stored(
        names.select("name").distinct().withColumn("key", F.md5("name"))
    )
    max_end = F.least(F.col("start") + _MAX_WORD_LENGTH, F.length("name"))
    word = F.substring("name", F.col("start") + 1, F.col("end") - F.col("start"))
    substrings = (
        distinct_names.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.length("name") - 1))
        )
        .withColumn("end", F.explode(F.sequence(F.col("start") + 1, max_end)))
        .select("key", "start", "end", word.alias("word"))
    )
    arc = F.struct("start", "end", (log_total - F.log("count")).alias("cost"))
    lattices = (
        salted_join(substrings, word_counts, "inner", "word")
        .groupBy("key")
        .agg(F.collect_list(arc).alias("arcs"))
    )
    schema = "name string, words array<string>"
    return map_batches(
        distinct_names.join(lattices, "key", "left"), _segment_names, schema, log_total
    )


def viterbi(
    name: str, arcs: Iterable[tuple[int, int, float]], unknown_cost: float
) -> list[str]:
    """Find the minimum-cost segmentation into known words (start, end, cost) and unknown spans."""
    arcs_by_end = [[] for _ in range(len(name) + 1)]
    for start, end, cost in arcs:
        arcs_by_end[end].append((start, cost))
    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_unknown, (best[-1][0] + unknown_cost, end - 1))
        best_unknown = (cost + _COST_PER_UNKNOWN_LETTER, start)
        known_candidates = (
            (best[start][0] + cost, start) for start, cost in arcs_by_end[end]
        )
        best.append(min([best_unknown, *known_candidates]))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def has_word(words: Sequence[str] = UNWANTED_WORDS) -> Column:
    """Check whether `tokens` contains any of `words`, as a weak label for unlabelled URLs."""
    return F.arrays_overlap("tokens", F.lit(list(words)).cast("array<string>"))


def fit_naive_bayes(
    urls: DataFrame, is_blocked: Column, smoothing: float = 1.0
) -> NaiveBayes:
    """Fit naive Bayes on tokenized URLs, skipping rows where `is_blocked` is null."""
    labelled = urls.select(is_blocked.alias("blocked"), "tokens").dropna()
    class_count_exprs = (
        F.count_if("blocked").alias("bad"),
        F.count_if(~F.col("blocked")).alias("good"),
    )
    tokens = labelled.withColumn("token", F.explode("tokens"))
    token_counts = stored(tokens.groupBy("token").agg(*class_count_exprs))
    n_blocked, n_allowed = labelled.agg(*class_count_exprs).first()
    totals = token_counts.agg(
        *(F.sum(F.col(name) + smoothing).alias(name) for name in ("bad", "good"))
    )
    blocked_log_prob, allowed_log_prob = (
        F.log((F.col(name) + smoothing) / (total or 1))
        for name, total in totals.first().asDict().items()
    )
    weight = (
        blocked_log_prob - allowed_log_prob if n_blocked and n_allowed else F.lit(0.0)
    )
    prior = math.log((n_blocked + smoothing) / (n_allowed + smoothing))
    return NaiveBayes(prior, token_counts.select("token", weight.alias("weight")))


def classify_urls(
    urls: DataFrame, model: NaiveBayes, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add `rule`, `verdict` and the model's `log_odds` of blocking to tokenized URLs.

    The longest matching rule applies, with ties resolved to block. If no rule matches, a URL is
    blocked when its log odds are above 0. Out-of-vocabulary tokens are ignored.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule's verdict is 'allow' or 'block'")
    tokens = urls.select("row", F.explode("tokens").alias("token"))
    log_likelihood_ratios = (
        salted_join(tokens, model.weights, "inner", "token")
        .groupBy("row")
        .agg(F.sum("weight").alias("evidence"))
    )
    log_odds = F.round(model.prior + F.zeroifnull("evidence"), 9)
    model_verdict = F.when(log_odds > 0, "block").otherwise("allow")
    return (
        urls.join(log_likelihood_ratios, "row", "left")
        .withColumn("fitting", _match_longest_rule(rules))
        .select(
            *("page_id", "host", "path", "fitting.rule"),
            F.coalesce("fitting.verdict", model_verdict).alias("verdict"),
            log_odds.alias("log_odds"),
            "tokens",
        )
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    candidates = [
        F.lit(None).cast("struct<length: int, verdict: string, rule: string>")
    ]
    for verdict, host, path in rules:
        is_match = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col(
            "path"
        ).startswith(path)
        fields = {"length": len(host + path), "verdict": verdict, "rule": host + path}
        rule = F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
        candidates.append(F.when(is_match, rule))
    return F.array_max(F.array(*candidates))


def _extract_letter_runs(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_LETTERS_PATTERN), 0)


def _total_word_count(word_counts: DataFrame) -> int:
    return word_counts.agg(F.sum("count")).first()[0] or 1


def _segment_names(batches: Batches, unknown_cost: float) -> Iterator[Columns]:
    for batch in batches:
        words = [
            viterbi(
                name.as_py(), (arc.values() for arc in arcs.as_py() or ()), unknown_cost
            )
            for name, arcs in zip(batch["name"], batch["arcs"], strict=True)
        ]
        yield {"name": batch["name"], "words": words}
