"""Scan documents for licences using prioritised signature rules.

The scan is a single expression of Spark built-in functions and needs no shuffle. Each word is first
looked up in the keyword set. A keyword's rules are evaluated only where it occurs, over a short
lookahead window, so the cost is linear in text length and nearly independent of the rule count.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from aisleflow.llm.license_rules import PHRASES, RULES, Rule

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Maximum number of words a signature may span.
SIGNATURE_WORDS = 40


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _listed(values: Iterable[str]) -> str:
    return ", ".join(map(_quote_sql_string, values))


def _build_let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _build_keyword_positions_sql(keywords: Iterable[str]) -> str:
    """Build SQL over ``words`` for each keyword's position and lower-cased lookahead window."""
    is_keyword = f"lower(word) in ({_listed(keywords)})"
    positions = f"transform(words, (word, place) -> if({is_keyword}, place, -1))"
    lookahead = f"array_join(slice(words, place + 1, {SIGNATURE_WORDS}), ' ')"
    lowercased = f"translate({lookahead}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"transform(array_remove({positions}, -1), place -> struct(place, {lowercased} as ahead))"


def _build_mentions_sql(phrases: Mapping[str, str]) -> str:
    """Build SQL over ``sites`` for the label and position of every phrase occurrence."""
    labels = [
        f"if(startswith(site.ahead || ' ', {_quote_sql_string(phrase + ' ')}), {_quote_sql_string(label)}, null)"
        for phrase, label in phrases.items()
    ]
    matched_labels = f"array_compact(cast(array({', '.join(labels)}) as array<string>))"
    mention = "struct(label, bigint(site.place) as start)"
    return f"flatten(transform(sites, site -> transform({matched_labels}, label -> {mention})))"


def _build_matches_sql(rules: Sequence[Rule]) -> str:
    """Build SQL for the best match at each of ``sites``, by priority, length, then rule order."""
    candidates_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        text = f"regexp_extract(site.ahead, {_quote_sql_string(rule.pattern)}, 0)"
        candidates_by_keyword[rule.keyword].append(
            f"struct({rule.priority} as priority, {text} as text, {-rule_index} as precedence,"
            f" {_quote_sql_string(rule.label)} as label)"
        )
    cases = [
        f"when {_quote_sql_string(keyword)} then array({', '.join(exprs)})"
        for keyword, exprs in candidates_by_keyword.items()
    ]
    candidates = _build_let_sql(
        "keyword",
        "substring_index(site.ahead, ' ', 1)",
        f"case keyword {' '.join(cases)} end",
    )
    match = """struct(
        attempt.priority as priority, size(split(attempt.text, ' ')) as length,
        attempt.precedence as precedence,
        site.place as start, attempt.label as label)"""
    matched_candidates = f"filter({candidates}, attempt -> attempt.text != '')"
    best_match = f"array_max(transform({matched_candidates}, attempt -> {match}))"
    return f"array_compact(transform(sites, site -> {best_match}))"


def _build_overlap_filter_sql() -> str:
    """Build SQL that suppresses overlapping ``matches`` by priority, then by containment.

    Matches are sorted and have distinct start positions, so only nearby entries can overlap.
    """
    neighbours = f"slice(matches, greatest(number - {SIGNATURE_WORDS}, 0) + 1, {2 * SIGNATURE_WORDS + 1})"
    overlaps = "rival.start < own.start + own.length and own.start < rival.start + rival.length"
    contains = "rival.start < own.start and rival.start + rival.length >= own.start + own.length"
    takes_precedence = (
        f"rival.priority > own.priority or rival.priority = own.priority and {contains}"
    )
    is_suppressed = (
        f"exists({neighbours}, rival -> {overlaps} and ({takes_precedence}))"
    )
    filtered_matches = f"filter(matches, (own, number) -> not {is_suppressed})"
    return f"""transform({filtered_matches}, own -> struct(
        own.label as label, bigint(own.start) as start, bigint(own.start + own.length) as end,
        own.priority / 100 as score))"""


def scan_licenses(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Scan the full ``text`` and add ``n_words``, ``mentions`` and ``licenses`` columns.

    Words are delimited by non-alphanumeric ASCII characters and indexed from 0. ``mentions`` holds
    the ``label`` and ``start`` of each literal phrase. ``licenses`` holds the ``label``, ``start``,
    ``end`` and ``score`` of each detection. Only the best match at each position is kept. A
    detection is suppressed by an overlapping one of higher priority, or by one of equal priority
    that contains it. Null or empty text yields zero words and two empty arrays.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule")
    keywords = {rule.keyword for rule in rules} | {
        phrase.split()[0] for phrase in phrases
    }
    licenses_sql = _build_let_sql(
        "matches", _build_matches_sql(rules), _build_overlap_filter_sql()
    )
    result_sql = (
        f"struct(bigint(size(words)) as n_words, {_build_mentions_sql(phrases)} as mentions,"
        f" {licenses_sql} as licenses)"
    )
    words_sql = (
        f"regexp_extract_all(coalesce(text, ''), {_quote_sql_string(WORD_PATTERN)}, 0)"
    )
    body_sql = _build_let_sql(
        "sites", _build_keyword_positions_sql(sorted(keywords)), result_sql
    )
    scan_sql = f"transform(array({words_sql}), words -> {body_sql})"
    # Explode a single-element array so the scan is evaluated once, not once per field reference.
    scanned = documents.withColumn("licenses", explode(expr(scan_sql)))
    fields = ("n_words", "mentions", "licenses")
    return scanned.withColumns({name: col("licenses")[name] for name in fields})
