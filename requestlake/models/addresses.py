"""Standardize and fuzzy-match street addresses so that variants don't split per-address counts."""

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnotnull,
    levenshtein,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    str_to_map,
    struct,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

from requestlake.functions.geo import haversine_distance_m, has_valid_coordinates
from requestlake.operators.chains import resolve_chain_roots
from requestlake.operators.ranking import count_by
from requestlake.operators.skew import skew_join
from requestlake.storage.scratch import materialize

# Postal abbreviations for compass directions and street suffixes.
_DIRECTIONS = {
    "NORTH": "N",
    "NORTHEAST": "NE",
    "EAST": "E",
    "SOUTHEAST": "SE",
    "SOUTH": "S",
    "SOUTHWEST": "SW",
    "WEST": "W",
    "NORTHWEST": "NW",
}
_STREET_SUFFIXES = {
    "AV": "AVE",
    "AVENUE": "AVE",
    "BOULEVARD": "BLVD",
    "COURT": "CT",
    "DRIVE": "DR",
    "HIGHWAY": "HWY",
    "LANE": "LN",
    "PARKWAY": "PKWY",
    "PLACE": "PL",
    "ROAD": "RD",
    "SQUARE": "SQ",
    "STR": "ST",
    "STREET": "ST",
    "TERRACE": "TER",
    "WAY": "WAY",
}

# Two similar street names match if the same house number on each is within this distance. Without
# coordinates, one name must have at least this many times as many house numbers as the other.
_SAME_PLACE_M = 150
_DOMINANCE_RATIO = 4


def match_addresses(silver: DataFrame) -> DataFrame:
    """Build a lookup table from each distinct `street_address` to its canonical `address`.

    `request_count` counts requests per spelling, and `address_requests` sums them per canonical
    address. `match` is `exact`, `standardized` (case, spacing, punctuation, accents,
    abbreviations, trailing notes) or `corrected` (a typo in the street name).
    """
    spellings = materialize(_standardize_addresses(_aggregate_spellings(silver)))
    corrections = materialize(_find_corrections(spellings))
    match_type = (
        when(isnotnull("root"), "corrected")
        .when(col("address") != col("street_address"), "standardized")
        .otherwise("exact")
    )
    matched = skew_join(spellings, corrections, ["address"], "left").select(
        "street_address",
        coalesce("root", "address").alias("address"),
        match_type.alias("match"),
        "request_count",
    )
    totals = matched.groupBy("address").agg(
        F.sum("request_count").alias("address_requests")
    )
    return skew_join(matched, materialize(totals), ["address"], "inner").select(
        *matched.columns, "address_requests"
    )


def _aggregate_spellings(silver: DataFrame) -> DataFrame:
    """Return each distinct spelling with its request count and most frequent valid `point`."""
    has_location = has_valid_coordinates() & expr("latitude != 0 AND longitude != 0")
    address_points = silver.filter(trim("street_address") != "").select(
        "street_address",
        when(has_location, struct("latitude", "longitude")).alias("point"),
    )
    return (
        count_by(address_points, "street_address", "point", name="n")
        .groupBy("street_address")
        .agg(
            F.sum("n").alias("request_count"),
            expr("max(struct(n, point.*)) FILTER (WHERE point IS NOT NULL) AS point"),
        )
    )


def _standardize_addresses(spellings: DataFrame) -> DataFrame:
    """Add `address` and its components: `house` (number and direction), `name` and `kind` (suffix).

    In "5 ELM ST NEAR PARK AVE" the words after the first street suffix are a note, but in
    "5 OLD ST MARY AVE" they are part of the name. They are therefore dropped only if the shorter
    address also appears in the data and isn't known to be at a different location. Unparseable
    text is only normalized, and its components are empty.
    """
    suffixes = "|".join(_accepted_spellings(_STREET_SUFFIXES))
    # Don't treat a second suffix (as in "9 PARK LANE AVE") or a quadrant as a trailing note.
    parses = {
        "whole": _extract_address("$"),
        "short": _extract_address(f"(?! (?:{suffixes})(?: |$)) "),
    }
    normalized = spellings.withColumn("tidy", _normalize_address_text("street_address"))
    parsed = materialize(
        normalized.withColumns(parses).withColumn("stem", col("short.address"))
    )

    unambiguous = parsed.filter("short IS NULL").groupBy(
        col("whole.address").alias("stem")
    )
    known_addresses = unambiguous.agg(
        F.max("point").alias("place"), lit(True).alias("attested")
    )
    joined = skew_join(parsed, known_addresses, ["stem"], "left").select("*", "point.*")
    is_same_location = coalesce(
        haversine_distance_m("place") <= _SAME_PLACE_M, "attested"
    )

    fallback = coalesce(nullif("tidy", lit("")), "street_address").alias("address")
    unparsed = struct(
        fallback, *(lit("").alias(part) for part in ("house", "name", "kind"))
    )
    best_parse = coalesce(when(is_same_location, col("short")), "whole", unparsed)
    return joined.withColumn("chosen", best_parse).select(
        *spellings.columns, "chosen.*"
    )


def _extract_address(end_pattern: str) -> Column:
    """Parse the shortest prefix of `tidy` that is an address followed by `end_pattern`."""
    directions = _accepted_spellings(_DIRECTIONS)
    suffixes = _accepted_spellings(_STREET_SUFFIXES)
    pattern = (
        rf"^(\d+\p{{L}}?) (?:({'|'.join(directions)}) )?(.+?) ({'|'.join(suffixes)})"
        rf"( [NS][EW](?= |$))?+{end_pattern}"
    )
    number, direction, name, suffix, quadrant = (
        regexp_extract("tidy", pattern, group) for group in range(1, 6)
    )
    parts = {
        "house": concat_ws(" ", number, _look_up(directions, direction)),
        "name": name,
        "kind": concat_ws("", _look_up(suffixes, suffix), quadrant),
    }
    address = concat_ws(" ", *parts.values()).alias("address")
    parsed = struct(address, *(value.alias(part) for part, value in parts.items()))
    return when(col("tidy").rlike(pattern), parsed)


def _find_corrections(spellings: DataFrame) -> DataFrame:
    """Map each misspelled `address` to its correction, `root`.

    Uses symmetric-delete matching: names one edit apart become equal after deleting a character
    from one or both. The deletion variants serve as blocking keys, and each address is compared
    only with the best-supported candidate in its block. Numbered streets and very short names are
    skipped, because a one-character difference there means a different street.
    """
    addresses = (
        spellings.filter(col("name").rlike(r"^\D{4,}$"))
        .groupBy("address", "house", "name", "kind")
        .agg(F.sum("request_count").alias("requests"), F.max("point").alias("point"))
    )
    house_counts = materialize(count_by(addresses, "name", name="houses"))
    joined = skew_join(addresses, house_counts, ["name"], "inner")
    addresses = materialize(
        joined.select("*", "point.latitude", "point.longitude").drop("point")
    )
    deletion_variants = addresses.withColumn(
        "shortened",
        expr(
            "explode(transform(sequence(1, length(name) + 1),"
            " i -> xxhash64(overlay(name, '', i, 1))))"
        ),
    )
    rank_key = struct("houses", "requests", "address", "name", "latitude", "longitude")
    candidates = deletion_variants.withColumn(
        "best", F.max(rank_key).over(Window.partitionBy("house", "kind", "shortened"))
    )
    is_same_house = coalesce(
        haversine_distance_m("best") <= _SAME_PLACE_M,
        expr(f"best.houses >= houses * {_DOMINANCE_RATIO}"),
    )
    typos = candidates.filter(
        _is_one_edit_apart(col("name"), col("best.name")) & is_same_house
    )
    links = typos.groupBy("address").agg(F.max("best")["address"].alias("better"))
    roots = resolve_chain_roots(
        addresses.join(links, "address", "left"), "address", "better"
    )
    return roots.select("address", "root")


def _is_one_edit_apart(name: Column, other: Column) -> Column:
    """Check whether candidate names differ by one inserted, deleted, substituted or moved letter."""
    is_anagram = sort_array(split(name, "")) == sort_array(split(other, ""))
    return (name != other) & ((levenshtein(name, other, 1) == 1) | is_anagram)


def _normalize_address_text(col_name: str) -> Column:
    """Convert to uppercase, strip accents and punctuation, and collapse whitespace."""
    accented = "".join(map(chr, range(0xC0, 0x180)))
    unaccented = "".join(unicodedata.normalize("NFD", letter)[0] for letter in accented)
    stripped = regexp_replace(
        translate(upper(col_name), accented, unaccented), r"['’\p{M}]", ""
    )
    return trim(regexp_replace(stripped, r"[^\p{L}\p{N}]+", " "))


def _accepted_spellings(abbreviations: dict[str, str]) -> dict[str, str]:
    """Extend the mapping with its own abbreviations and one-letter deletions of longer words."""
    deletion_variants = {
        word[:i] + word[i + 1 :]: abbrev
        for word, abbrev in abbreviations.items()
        if len(word) > 5
        for i in range(len(word))
    }
    return (
        deletion_variants
        | abbreviations
        | {abbrev: abbrev for abbrev in abbreviations.values()}
    )


def _look_up(mapping: dict[str, str], word: Column) -> Column:
    entries = ",".join(f"{spelling}:{abbrev}" for spelling, abbrev in mapping.items())
    return try_element_at(str_to_map(lit(entries)), word)
