"""Entity resolution for customer accounts, using exact and fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lower, substring

from meterflow.execution import materialize
from meterflow.functions.text import extract_digits, replace_whitespace
from meterflow.operators.graphs import connected_components
from meterflow.operators.joins import lookup_join
from meterflow.operators.similarity import edit_distance_self_join

MIN_NAME_LENGTH = 6


def group_linked_accounts(accounts: DataFrame, service_exports: DataFrame) -> DataFrame:
    """Group accounts that are transitively linked by a shared member number or phone number.

    Each account gets an edge to the lowest account number with the same identifier. This avoids a
    pairwise join: a switchboard number on a million accounts produces only a million edges.
    """
    is_valid_phone = col("shared").rlike(r"\A([0-9])(?!\1{9})[0-9]{9}\z")
    phone_keys = (
        service_exports.select("accountno", extract_digits("phone").alias("shared"))
        .filter(is_valid_phone)
        .distinct()
        .join(accounts, "accountno", "left_semi")
    )
    member_keys = accounts.selectExpr(
        "accountno", "'member ' || memberno AS shared"
    ).dropna()
    match_keys = phone_keys.union(member_keys)
    min_ids = match_keys.groupBy("shared").agg(F.min("accountno").alias("lowest"))
    edges = lookup_join(match_keys, min_ids, ["shared"]).selectExpr(
        "accountno AS a", "lowest AS b"
    )
    components = connected_components(edges).toDF("accountno", "group_id")
    non_root_counts = components.groupBy("group_id").count()
    grouped = accounts.join(components, "accountno", "left").selectExpr(
        "accountno", "coalesce(group_id, accountno) AS group_id"
    )
    return lookup_join(grouped, non_root_counts, ["group_id"]).selectExpr(
        "accountno", "group_id", "coalesce(count, 0) + 1 AS group_size"
    )


def find_fuzzy_duplicates(contacts: DataFrame) -> DataFrame:
    """Find account pairs of different members with similar contact names in the same ZIP code.

    Returns every pair within an edit distance of two. Distinct names are matched first, then joined
    to members and finally to accounts, so common names and members with many accounts do not
    generate unnecessary intermediate pairs.
    """
    normalized_name = replace_whitespace(
        lower(concat_ws("", "last_name", "first_name")), ""
    )
    candidates = materialize(
        contacts.select(
            substring(extract_digits("zip"), 1, 5).alias("block"),
            normalized_name.alias("text"),
            expr("coalesce('member ' || memberno, 'account ' || accountno) AS owner"),
            "accountno",
        )
        .filter(f"length(block) = 5 AND length(text) >= {MIN_NAME_LENGTH}")
        .distinct()
    )
    owners = candidates.drop("accountno").distinct()
    name_counts = owners.groupBy("block", "text").count()
    exact_matches = name_counts.filter("count > 1").selectExpr(
        "block", "text AS text_a", "text AS text_b", "0 AS edit_distance"
    )
    pairs = edit_distance_self_join(name_counts.drop("count")).unionByName(
        exact_matches
    )
    for side in "ab":
        join_keys = ["block", f"text_{side}"]
        pairs = pairs.join(owners.toDF(*join_keys, f"owner_{side}"), join_keys)
    pairs = pairs.filter("owner_a < owner_b OR owner_a > owner_b AND edit_distance > 0")
    for side in "ab":
        join_keys = ["block", f"text_{side}", f"owner_{side}"]
        pairs = pairs.join(candidates.toDF(*join_keys, f"account_{side}"), join_keys)
    return pairs.groupBy(
        expr("least(account_a, account_b) AS accountno_a"),
        expr("greatest(account_a, account_b) AS accountno_b"),
    ).agg(expr("min(edit_distance) AS edit_distance"))
