"""Allow or block URLs using explicit rules and a tree of path templates learned per host.

The tree is built from one branching point to the next using counts per distinct path shape
(normalized path), so a host's URLs are never collected in one place. Every join back to a host or
branch is salted. Only built-in Spark functions are used.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import ColumnOrName, first_match, safe_divide
from marketlens.llm.joins import salted_left_join
from marketlens.operators.relational import union_by_name, sum_by_key
from marketlens.session import materialize, new_scratch_path

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate gambling, drug and adult spam.
SPAM_WORDS = ("adult", "bets", "betting", "casino", "pills", "poker", "porn", "viagra")

# Variable parts of a path: UUIDs, long hexadecimal ids and numbers.
_VARIABLE_SEGMENT_PATTERN = (
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}|[0-9]+"
)
_COUNT_COLUMNS = ("urls", "labelled", "bad")
# A checkpoint inherits Spark's size estimate, whose digit count multiplies with each pass of joins
# until query planning stalls. Reading from files resets it, so every Nth pass is written to files.
_PASSES_PER_ESTIMATE = 4
# Number of equal-width purity bins used to calibrate the threshold.
_PURITY_STEPS = 1024


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a `path` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class TreeSettings:
    """Settings for learning path templates and deciding which to block.

    A branch with fewer than `min_branch_urls` URLs is treated as a variable segment. A branch whose
    bad-label rate is within `max_z` standard errors of its siblings' is considered similar to them.
    Both are merged into `*`, along with their subtrees. There is no limit on path depth.

    Purity is a template's bad-label rate, smoothed with `prior_labels` pseudo-counts at the global
    rate. A labelled template is blocked when its purity is at least `block_purity`. Smoothing
    underestimates the purity of small templates, so lower purities are also blocked where held-out
    labels are bad at that rate.
    """

    min_branch_urls: int = 5
    max_z: float = 3.0
    prior_labels: float = 4.0
    block_purity: float = 0.7


def parse_host_and_path(url: ColumnOrName) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path after the first `://`, else empty strings."""
    url, pattern = F.coalesce(url, F.lit("")), r"://([^/?#]*)([^?#]*)"
    host, path = (F.regexp_extract(url, pattern, group) for group in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def is_likely_spam(html: ColumnOrName, max_symbol_ratio: float = 0.05) -> Column:
    """Flag spam keywords or a high symbol ratio, as a heuristic label for unlabelled crawls.

    Returns null for null input.
    """
    text = F.regexp_replace(html, r"<[^<>]*+>|&#?\w++;", " ")
    symbol_count = F.regexp_count(text, F.lit(r"[!#$%&*|]"))
    has_spam_word = text.rlike(rf"(?i)(?<![a-z])(?:{'|'.join(SPAM_WORDS)})(?![a-z])")
    return (symbol_count > max_symbol_ratio * F.length(text)) | has_spam_word


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[Rule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Classify each row's `url` as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`. `is_bad` is the
    row's label, or null if unknown. The longest matching rule takes precedence, with ties broken by
    list order. If no rule matches, the row's template determines the verdict.

    Null and malformed URLs get an empty host and path and are classified as one group. Duplicate
    rows are preserved and each is counted. Without labels, only rules can block a URL.
    """
    host, path = parse_host_and_path("url")
    shape = F.rtrim(F.regexp_replace(path, _VARIABLE_SEGMENT_PATTERN, "*"), F.lit("/"))
    key_columns = [host.alias("host"), shape.alias("shape")]
    shapes = (
        pages.select(*key_columns, is_bad.alias("is_bad"))
        .groupBy("host", "shape")
        .agg(F.count("*"), F.count("is_bad"), F.count_if("is_bad"))
        .toDF("host", "shape", *_COUNT_COLUMNS)
    )
    urls = pages.select("page_id", *key_columns, path.alias("path"))
    templates, threshold = _score_templates(shapes, settings)
    urls = salted_left_join(urls, templates, ["host", "shape"], "page_id")
    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    rule_conditions = [
        (rule.fits(F.col("host"), F.col("path")), rule) for rule in sorted_rules
    ]
    template_verdict = F.when(F.col("purity") >= threshold, BLOCK).otherwise(ALLOW)
    return urls.select(
        "page_id",
        "host",
        "path",
        first_match(((cond, str(r)) for cond, r in rule_conditions), None)
        .cast("string")
        .alias("rule"),
        first_match(
            ((cond, r.verdict) for cond, r in rule_conditions), template_verdict
        ).alias("verdict"),
        "template",
        "purity",
    )


def _score_templates(
    shapes: DataFrame, settings: TreeSettings
) -> tuple[DataFrame, float]:
    """Return the `template` and `purity` per host and shape, and the blocking threshold.

    `purity` is null for templates with no labels.
    """
    shapes = materialize(shapes.withColumn("template", F.lit("")))
    total_labelled, total_bad = shapes.agg(F.sum("labelled"), F.sum("bad")).first()
    shapes = _grow(shapes, settings)

    prior = settings.prior_labels * ((total_bad or 0) + 1) / ((total_labelled or 0) + 2)
    purity = safe_divide(
        F.col("bad") + prior, F.col("labelled") + settings.prior_labels
    )
    node_keys = ["host", "template"]
    labelled_templates = sum_by_key(shapes, node_keys, _COUNT_COLUMNS).filter(
        F.col("labelled") > 0
    )
    purities = labelled_templates.select(*node_keys, purity.alias("purity"))
    templates = salted_left_join(
        shapes.drop(*_COUNT_COLUMNS), purities, node_keys, spread_by="shape"
    )
    return templates, _calibrate_threshold(labelled_templates, prior, settings)


def _calibrate_threshold(
    templates: DataFrame, prior: float, settings: TreeSettings
) -> float:
    """Lower the purity threshold as far as the held-out bad-label rate exceeds `block_purity`.

    Uses leave-one-out scoring: each label gets the purity its template would have without it.
    """

    def score_leave_one_out(is_bad: int, label_count: Column) -> Column:
        purity = safe_divide(
            F.col("bad") - is_bad + prior, F.col("labelled") - 1 + settings.prior_labels
        )
        purity_bin = F.floor(purity * _PURITY_STEPS)
        return F.struct(
            purity_bin.alias("step"),
            label_count.alias("labels"),
            (is_bad * label_count).alias("bad"),
        )

    scores = F.array(
        score_leave_one_out(1, F.col("bad")),
        score_leave_one_out(0, F.col("labelled") - F.col("bad")),
    )
    scored_labels = templates.filter(F.col("labelled") > 1).select(F.inline(scores))
    histogram = sum_by_key(scored_labels, ["step"], ["labels", "bad"]).collect()
    threshold, excess_bad = settings.block_purity, 0.0
    for purity_bin, label_count, bad_count in sorted(histogram, reverse=True):
        excess_bad += bad_count - settings.block_purity * label_count
        if excess_bad > 0:
            threshold = min(threshold, purity_bin / _PURITY_STEPS)
            excess_bad = 0.0
    return threshold


def _grow(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template to the depth of its shape. Each pass reads only incomplete templates."""
    is_incomplete = _depth("template") < _depth("shape")
    completed = [shapes.filter(~is_incomplete)]
    extend_fns = cycle((_extend_templates, _advance_to_fork))
    while not (shapes := shapes.filter(is_incomplete)).isEmpty():
        checkpoint = materialize if len(completed) % _PASSES_PER_ESTIMATE else _stored
        shapes = checkpoint(next(extend_fns)(shapes, settings))
        completed.append(shapes.filter(~is_incomplete))
    return union_by_name(completed)


def _extend_templates(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Append the next segment to each template, or `*` if that branch is merged."""
    parent_keys = ["host", "template"]
    shapes = shapes.withColumn("segment", F.get(_remaining_segments(), 0))
    literal_steps = _steps(shapes, parent_keys, settings).filter(F.col("step") != "*")
    template = F.concat_ws("/", "template", F.coalesce("step", F.lit("*")))
    return salted_left_join(
        shapes, literal_steps, [*parent_keys, "segment"], spread_by="shape"
    ).select("host", "shape", *_COUNT_COLUMNS, template.alias("template"))


def _advance_to_fork(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """Extend each template up to, but not including, the first level where its shapes diverge.

    The shapes remain siblings until then, so these levels can be tested in a single pass, with the
    same result as repeated calls to `_extend_templates`.
    """
    # Use a hash as the key to avoid copying a long template to every exploded segment row.
    shapes = shapes.withColumn(
        "node", F.unhex(F.sha2(F.concat("host", "template"), 256))
    )
    segments = shapes.select(
        "node",
        *_COUNT_COLUMNS,
        F.posexplode(_remaining_segments()).alias("n", "segment"),
    )
    common_step = F.when(
        F.min("step") == F.max("step"), F.concat(F.lit("/"), F.min("step"))
    )
    level_keys = ["node", "n"]
    levels = (
        _steps(segments, level_keys, settings)
        .groupBy(*level_keys)
        .agg(common_step.alias("step"))
    )
    steps = F.sort_array(F.collect_list(F.struct("n", "step")))["step"]
    prefix_length = F.coalesce(
        F.min(F.when(F.col("step").isNull(), F.col("n"))), F.max("n") + 1
    )
    common_prefixes = levels.groupBy("node").agg(
        F.array_join(F.slice(steps, 1, prefix_length), "").alias("trunk")
    )
    extended_template = F.concat("template", "trunk")
    template = F.call_function(
        "substring_index", extended_template, F.lit("/"), _depth("shape") + 1
    )
    return salted_left_join(
        shapes, common_prefixes, ["node"], spread_by="shape"
    ).select("host", "shape", *_COUNT_COLUMNS, template.alias("template"))


def _steps(
    segments: DataFrame, parent_keys: list[str], settings: TreeSettings
) -> DataFrame:
    """Return each branch's `step`: `*` if small or similar to its siblings, else its `segment`."""
    branches = sum_by_key(segments, [*parent_keys, "segment"], _COUNT_COLUMNS)
    parent_totals = sum_by_key(branches, parent_keys, _COUNT_COLUMNS[1:]).toDF(
        *parent_keys, "all_labelled", "all_bad"
    )
    is_literal = (F.col("urls") >= settings.min_branch_urls) & ~_is_similar_to_siblings(
        settings.max_z
    )
    return salted_left_join(
        branches, parent_totals, parent_keys, spread_by="segment"
    ).select(
        *parent_keys,
        "segment",
        F.when(is_literal, F.col("segment")).otherwise("*").alias("step"),
    )


def _depth(path: str) -> Column:
    return F.regexp_count(path, F.lit("/"))


def _remaining_segments() -> Column:
    return F.slice(F.split("shape", "/"), _depth("template") + 2, _depth("shape"))


def _stored(shapes: DataFrame) -> DataFrame:
    scratch_path = new_scratch_path(shapes.sparkSession, "url-shapes")
    shapes.write.parquet(scratch_path)
    return shapes.sparkSession.read.schema(shapes.schema).parquet(scratch_path)


def _is_similar_to_siblings(max_z: float) -> Column:
    """Run a two-proportion z-test against the pooled siblings; false if either has no labels."""
    branch_count = F.col("labelled")
    sibling_count = F.col("all_labelled") - F.col("labelled")
    rate_diff = safe_divide("bad", branch_count) - safe_divide(
        F.col("all_bad") - F.col("bad"), sibling_count
    )
    pooled_rate = safe_divide("all_bad", "all_labelled")
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (safe_divide(F.lit(1), branch_count) + safe_divide(F.lit(1), sibling_count))
    )
    return F.coalesce(rate_diff * rate_diff <= max_z**2 * variance, F.lit(False))
