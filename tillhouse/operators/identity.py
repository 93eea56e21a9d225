"""Entity resolution: assign one buyer ID per person despite typos, initials, invalid birthdays and address changes.

Matching has two phases:

1. A record with a first name, a last name and a birthday has a complete *identity*. Two identities that
   match on two of these fields are linked if they share an email address, or if they have similar last
   names and share a phone number. Names are similar if they differ by a typo or by the second part of a
   hyphenated name. Similarity alone is not conclusive, since unrelated people and twins also have similar
   names. It applies only to an identity with no contact details that could contradict it, and links that
   identity to at most one other, so these links cannot transitively merge two people. Each connected
   component is one person.
2. A record with an incomplete identity is assigned to a person by the first *match key* that matches
   exactly one person. A match key never links two people, so an initial cannot merge twins.

Records are matched with equi-joins rather than pairwise comparisons, so the cost scales with the
number of records, however common a name is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count,
    day,
    inline,
    length,
    lit,
    month,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    year,
)

from tillhouse.functions.parsing import empty_to_null, parse_date
from tillhouse.functions.repair import recover_postcode, standard_date
from tillhouse.functions.text import (
    extract_name_before_hyphen,
    normalize_email,
    normalize_name,
    normalize_telephone,
    remove_char_at,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.skew import lookup_join, prefilter
from tillhouse.sources.workspace import materialize

# Sentinel value that source systems use for an unknown birthday.
PLACEHOLDER_BIRTHDAY = "1900-01-01"
# Below this length, a one-letter difference is more likely a different name than a typo.
MIN_LENGTH_FOR_TYPOS = 4

IDENTITY_FIELDS = ("first", "last", "born")
# Ordered strongest first. Families share a last name, address and phone number, so no key uses only those.
PARTIAL_MATCH_KEYS = (
    ("mail",),
    ("phone", "first"),
    ("phone", "born"),
    ("born", "initial", "last"),
    ("postcode", "born", "first"),
    ("postcode", "born", "last"),
    ("postcode", "first", "last"),
)

# Contact detail levels of an identity. Twins share an address and often a phone number, but not an email address.
_BARE, _HAS_PHONE, _HAS_MAIL = range(3)
# Strength of a conclusive match. Higher values are weaker.
_DEFINITE_MATCH = 0


def match_misspelt_buyers(raw: DataFrame) -> DataFrame:
    """Add ``buyer_id`` to every record of an export that includes telephone and email columns.

    The ID is a hash of the person's known attributes, so it does not depend on input order.
    A record with no match key is treated as a separate buyer.
    """
    records = _with_node_id(materialize(_with_normalized_fields(raw), "buyer-records"))
    identified = records.filter(_all_not_null(IDENTITY_FIELDS))
    partial = records.filter(~_all_not_null(IDENTITY_FIELDS))
    buyer_ids = materialize(_resolve_identities(identified), "people")
    assignments = buyer_ids.unionByName(
        _match_partial_records(partial, identified, buyer_ids)
    )
    return _with_buyer_id(records.select(*raw.columns, "node"), assignments).drop(
        "node"
    )


def _all_not_null(fields: Sequence[str]) -> Column:
    return reduce(and_, (col(name).isNotNull() for name in fields))


def _hash_key(fields: Sequence[str]) -> Column:
    """Return a hash key over ``fields``, or null if any of them is null."""
    return when(_all_not_null(fields), xxhash64(lit(" ".join(fields)), *fields))


def _with_normalized_fields(raw: DataFrame) -> DataFrame:
    birthday = col("birthday")
    birth_date = col("born")
    normalized = raw.withColumns(
        {
            "first": normalize_name(col("firstname")),
            "last": normalize_name(col("lastname")),
            "first_half": extract_name_before_hyphen(col("firstname")),
            "last_half": extract_name_before_hyphen(col("lastname")),
            "born": coalesce(parse_date(birthday), parse_date(standard_date(birthday))),
            "postcode": recover_postcode(col("addresszipcity")),
            "phone": normalize_telephone(col("telephone")),
            "mail": normalize_email(col("email")),
        }
    )
    # Ignore the century, because two-digit years get expanded to the wrong one.
    birth_yymmdd = (
        year(birth_date) % 100 * 10_000 + month(birth_date) * 100 + day(birth_date)
    )
    return normalized.withColumns(
        {
            "initial": empty_to_null(substring("first", 1, 1)),
            "first": when(length("first") > 1, col("first")),
            "last": empty_to_null(col("last")),
            "born": when(
                birth_date != lit(PLACEHOLDER_BIRTHDAY).cast("date"), birth_yymmdd
            ),
        }
    )


def _with_node_id(records: DataFrame) -> DataFrame:
    """Add ``node``, an ID shared by records that belong to the same buyer without further matching."""
    strongest_key = coalesce(*map(_hash_key, PARTIAL_MATCH_KEYS), xxhash64("uniqueid"))
    return records.withColumn(
        "node",
        coalesce(
            _hash_key(IDENTITY_FIELDS),
            xxhash64(strongest_key, "initial", *IDENTITY_FIELDS),
        ),
    )


def _with_buyer_id(nodes: DataFrame, assignments: DataFrame) -> DataFrame:
    return lookup_join(nodes, assignments, "node", "left").withColumn(
        "buyer_id", coalesce("buyer_id", "node")
    )


def _contact_level() -> Column:
    return (
        when(_all_not_null(["mail"]), _HAS_MAIL)
        .when(_all_not_null(["phone"]), _HAS_PHONE)
        .otherwise(_BARE)
    )


def _resolve_identities(identified: DataFrame) -> DataFrame:
    """Return ``(node, buyer_id)`` for each identity that is linked to another."""
    keys = materialize(_link_keys(_build_candidate_blocks(identified)), "link-keys")
    # Link nodes that share a key to the one with the highest contact level, so each needs only one edge.
    target_priority = col("standing")
    node = col("node")
    strength = col("strength")
    hubs = keys.groupBy("key").agg(
        F.max(struct(target_priority, node)).alias("hub"),
        F.min(struct(-target_priority, node))["node"].alias("rival"),
    )
    peer = col("hub.node")
    is_unique_better_hub = (col("hub.standing") > col("level")) & (peer == col("rival"))
    is_tied_with_shared_detail = (col("hub.standing") == col("level")) & col(
        "shares_detail"
    )
    candidate_links = lookup_join(keys.filter("seeks"), hubs, "key").filter(
        (node != peer)
        & (
            (strength == _DEFINITE_MATCH)
            | is_unique_better_hub
            | is_tied_with_shared_detail
        )
    )
    # Keep every definite match. Of an identity's other candidates, keep the strongest if it is unambiguous.
    best_links = candidate_links.groupBy(
        node, when(strength == _DEFINITE_MATCH, peer)
    ).agg(
        F.min(struct(strength, peer))["node"].alias("peer"),
        F.max(struct(-strength, peer))["node"].alias("rival"),
    )
    links = best_links.filter(col("peer") == col("rival")).select("node", "peer")
    return connected_components(links).toDF("node", "buyer_id")


def _build_candidate_blocks(identified: DataFrame) -> DataFrame:
    """Block identities on each pair of identity fields and return the details of those that share a block.

    ``name`` and ``half`` come from the remaining field, and are null if that field is the birthday.
    """

    def build_block(blocking_fields: tuple[str, ...]) -> Column:
        (other_field,) = set(IDENTITY_FIELDS) - set(blocking_fields)
        name, name_prefix = (
            [lit(None).cast("string")] * 2
            if other_field == "born"
            else [col(other_field), col(f"{other_field}_half")]
        )
        differing = lit(other_field).alias("differing")
        return struct(
            _hash_key(blocking_fields).alias("block"),
            differing,
            name.alias("name"),
            name_prefix.alias("half"),
        )

    block_rows = inline(array(*map(build_block, combinations(IDENTITY_FIELDS, 2))))
    blocks = identified.select("node", "mail", "phone", "postcode", block_rows)
    blocks = blocks.withColumn("member", xxhash64("block", "node"))
    shared_block_members = (
        blocks.groupBy("block", "member")
        .agg(F.max(_contact_level()).alias("level"))
        .withColumn("members", count("*").over(Window.partitionBy("block")))
        .filter(col("members") > 1)
    )
    return lookup_join(
        blocks, shared_block_members.select("member", "level"), "member"
    ).distinct()


def _link_keys(candidates: DataFrame) -> DataFrame:
    """Generate the join keys of each ``node``. Two identities share a ``key`` if they match under its rule.

    ``seeks`` marks the keys a node may initiate a link with, which excludes those superseded by better
    contact details. ``standing`` is the node's priority as a link target.
    """
    # Two names that differ by a typo are equal after deleting at most one character from each.
    name = col("name")
    past_end = length("name") + 1
    level = col("level")
    positions = sequence(
        when(length(name) >= MIN_LENGTH_FOR_TYPOS, 1).otherwise(past_end), past_end
    )
    name_variants = array_prepend(
        transform(positions, lambda pos: remove_char_at(name, pos)), col("half")
    )
    exploded = candidates.select(
        "*", posexplode_outer(name_variants).alias("place", "spelling")
    )

    def build_match_rule(
        strength: int, fields: tuple[str, ...], can_initiate: Column | bool
    ) -> Column:
        key = when(
            _all_not_null(fields), xxhash64("block", lit(strength), _hash_key(fields))
        )
        attributes = {
            "key": key,
            "strength": strength,
            "seeks": can_initiate,
            "shares_detail": fields != ("spelling",),
        }
        return struct(*(lit(value).alias(label) for label, value in attributes.items()))

    match_rules = array(
        build_match_rule(_DEFINITE_MATCH, ("mail",), can_initiate=True),
        build_match_rule(
            _DEFINITE_MATCH,
            ("spelling", "phone"),
            can_initiate=col("differing") == "last",
        ),
        build_match_rule(1, ("spelling", "phone"), can_initiate=level < _HAS_MAIL),
        build_match_rule(2, ("spelling", "postcode"), can_initiate=level == _BARE),
        build_match_rule(3, ("spelling",), can_initiate=level == _BARE),
    )
    # A name prefix can link to a full name but must not be a link target, or Al-Hassan would match Al-Rashid.
    target_priority = when(col("place") == 0, -1).otherwise(level).alias("standing")
    return exploded.select(
        "node", "level", target_priority, inline(match_rules)
    ).filter(col("key").isNotNull())


def _match_partial_records(
    partial: DataFrame, identified: DataFrame, buyer_ids: DataFrame
) -> DataFrame:
    """Return ``(node, buyer_id)`` for partial records with a key that matches exactly one person."""

    def explode_match_keys(records: DataFrame) -> DataFrame:
        match_keys = posexplode(array(*map(_hash_key, PARTIAL_MATCH_KEYS))).alias(
            "strength", "clue"
        )
        return records.select(
            "node", _contact_level().alias("level"), match_keys
        ).filter(col("clue").isNotNull())

    # A match on name and birthday alone must not override contact details that match no one.
    is_name_birthday_key = col("strength") == PARTIAL_MATCH_KEYS.index(
        ("born", "initial", "last")
    )
    partial_keys = explode_match_keys(partial).filter(
        ~is_name_birthday_key | (col("level") == _BARE)
    )
    unambiguous_keys = (
        _with_buyer_id(
            prefilter(explode_match_keys(identified), partial_keys, "clue"), buyer_ids
        )
        .groupBy("clue")
        .agg(F.min("buyer_id").alias("buyer_id"), F.max("buyer_id").alias("rival"))
        .filter(col("buyer_id") == col("rival"))
        .drop("rival")
    )
    best_match = F.min(struct("strength", "buyer_id"))["buyer_id"]
    return (
        lookup_join(partial_keys, unambiguous_keys, "clue")
        .groupBy("node")
        .agg(best_match.alias("buyer_id"))
    )
