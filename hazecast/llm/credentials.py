"""Secret scanning that links the components of a credential, using only Spark SQL functions.

Strong patterns are always reported. Weak patterns, such as a username, a URL or a random-looking string, are common
in harmless text. They are reported only when an interval join finds a complementary match nearby in the same
paragraph: a secret for an identifier or endpoint, and either of these for a secret.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.relational import let, settle


class Rule(NamedTuple):
    """A regex rule with leftmost, non-overlapping matches. Group `value` must have at least `shortest` characters."""

    kind: str
    role: str
    pattern: str
    value: int = 0
    shortest: int = 0


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE = "([A-Za-z0-9+/_.=-]+)"
_KEY_CHAR = "[A-Za-z0-9+/_-]"

STRONG_RULES = (
    Rule(
        "assign",
        "secret",
        f"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE}",
        value=2,
        shortest=8,
    ),
    Rule("access", "identifier", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "secret", "[0-9a-f]{32,}"),
)
WEAK_RULES = (
    Rule(
        "identifier",
        "identifier",
        r"(?<![A-Za-z0-9])(?:(?i:user(?:_?name)?|login|uid|(?:client|app|account|key)_?s?id)"
        f"{_ASSIGNMENT}[A-Za-z0-9_.@-]{{2,}}|ASIA[A-Z0-9]{{16}})",
    ),
    Rule(
        "endpoint",
        "endpoint",
        r"""(?<![A-Za-z0-9])(?:[a-z][a-z0-9+]{1,15}+://[^\s"'<>]*[^\s"'<>.,;)]"""
        f"|(?i:host(?:name)?|server|endpoint){_ASSIGNMENT}[A-Za-z0-9][A-Za-z0-9.:/_-]+)",
    ),
    Rule(
        "short_secret",
        "secret",
        f"(?i)(?<![a-z0-9])(?:(?:password|passwd|secret|token){_ASSIGNMENT}[a-z0-9+/_.=-]{{3,7}}+(?![a-z0-9+/_.=-])"
        f"|(?:pwd|pass|passphrase){_ASSIGNMENT}[^\\s\"';,]{{3,}})",
    ),
    Rule(
        "random_key",
        "secret",
        f"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{24}})(?={_KEY_CHAR}*[0-9])(?={_KEY_CHAR}*[A-Z])(?={_KEY_CHAR}*[a-z]){_KEY_CHAR}++={{0,2}}",
    ),
)
_PARAGRAPH_BREAK = Rule("break", "break", r"\n[\x20\t\r]*+\n")
_RULES = (*STRONG_RULES, *WEAK_RULES, _PARAGRAPH_BREAK)


def scan_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Return `doc_id` and `findings` for each row of `docs`, with findings sorted by start offset, then rule order.

    A finding has `start`, `end` (exclusive) and `value_start` offsets in code points, a `kind` and `role`, and the
    flags `strong` and `linked`. Complementary matches are linked if they don't overlap, are at most `reach` characters
    apart and have no blank line between them. An assignment's span includes its key; the value begins at `value_start`.

    Rows are scanned independently, so null and duplicate ids are preserved. A null or empty text has no findings,
    texts are never truncated, and other columns are ignored.
    """
    if reach < 1:
        raise ValueError("reach must be positive")
    matches = F.concat(
        *(
            _find_rule_matches(F.coalesce("text", F.lit("")), rule_id)
            for rule_id in range(len(_RULES))
        )
    )
    scanned = docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), matches.alias("matches")
    )
    scanned = settle(scanned, "matches")

    finding = F.struct(
        "start", "rule", "end", "value_start", "kind", "role", "strong", "linked"
    )
    findings_by_row = (
        _flag_nearby_complements(_extract_valid_matches(scanned), reach)
        .where(F.col("strong") | F.col("linked"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(finding)).alias("findings"))
    )
    findings = F.coalesce(
        F.transform("findings", lambda x: x.dropFields("rule")), F.array()
    )
    return scanned.join(findings_by_row, "row", "left").select(
        "doc_id", findings.alias("findings")
    )


def _find_rule_matches(text: Column, rule_id: int) -> Column:
    """Return a rule's matches, each with its length and its end offset relative to the end of the previous match."""
    rule = _RULES[rule_id]

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        return F.transform(
            matches,
            lambda match, index: F.struct(
                F.lit(rule_id).alias("rule"),
                index.alias("index"),
                (F.length(gaps[index]) + F.length(match)).alias("advance"),
                F.length(match).alias("length"),
                F.length(
                    F.regexp_extract(match, rule.pattern, rule.value)
                    if rule.value
                    else match
                ).alias("value"),
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(rule.pattern), 0),
        lambda matches: let(
            F.when(F.size(matches) > 0, F.split(text, rule.pattern)),
            lambda gaps: build_match_structs(matches, gaps),
        ),
    )


def _extract_valid_matches(scanned: DataFrame) -> DataFrame:
    """Return matches that meet the minimum value length, with absolute offsets and the paragraph index as `scope`."""

    def get_rule_field(field: str) -> Column:
        return F.lit([getattr(rule, field) for rule in _RULES])[F.col("rule")]

    cumulative_window = (
        Window.partitionBy("row", "rule")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        scanned.select("row", F.inline("matches"))
        .repartition("row")
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .where(F.col("value") >= get_rule_field("shortest"))
        .select(
            "row",
            "rule",
            (F.col("end") - F.col("length")).alias("start"),
            "end",
            (F.col("end") - F.col("value")).alias("value_start"),
            get_rule_field("kind").alias("kind"),
            get_rule_field("role").alias("role"),
            (F.col("rule") < len(STRONG_RULES)).alias("strong"),
        )
        .withColumn(
            "scope",
            F.count_if(F.col("role") == "break").over(
                Window.partitionBy("row").orderBy("start")
            ),
        )
        .where(F.col("role") != "break")
    )


def _flag_nearby_complements(matches: DataFrame, reach: int) -> DataFrame:
    """Flag matches with a complement within `reach` characters. The range join is binned to limit comparisons."""

    def explode_bins(margin: int) -> Column:
        first_bin = F.floor((F.col("start") - margin) / reach)
        last_bin = F.floor((F.col("end") + margin) / reach)
        return F.explode(F.sequence(first_bin, last_bin))

    left = matches.withColumn("cell", explode_bins(reach)).alias("own")
    right = matches.withColumn("cell", explode_bins(0)).alias("other")
    join_condition = F.expr(
        f"""own.row = other.row AND own.scope = other.scope AND own.cell = other.cell
        AND (own.role = 'secret') != (other.role = 'secret')
        AND greatest(own.start - other.end, other.start - own.end) BETWEEN 0 AND {reach:d}"""
    )
    linked = left.join(right, join_condition, "left_semi").select(
        "row", "rule", "start", F.lit(True).alias("linked")
    )
    return matches.join(linked.distinct(), ["row", "rule", "start"], "left").fillna(
        {"linked": False}
    )
