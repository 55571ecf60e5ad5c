"""Bulk lookups by card number or member id.

Single-key finders become semi-joins against a DataFrame of keys: a key
asked many times still returns each matching row once, and a very active
member's card is just another key (adaptive execution splits the skewed
partition of the large side of the join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def members_by_card(members: DataFrame, cards: DataFrame) -> DataFrame:
    return members.join(cards.select("cardnumber"), "cardnumber", "left_semi").select(members.columns)


def members_by_id(members: DataFrame, ids: DataFrame) -> DataFrame:
    return members.join(ids.select(F.col("member").alias("id")), "id", "left_semi")


def card_members(members: DataFrame, cards: DataFrame) -> DataFrame:
    """(cardnumber, member) for every asked card that belongs to a member."""
    return members_by_card(members, cards).select("cardnumber", F.col("id").alias("member"))


def accounts_by_card(accounts: DataFrame, members: DataFrame, cards: DataFrame) -> DataFrame:
    return card_members(members, cards).join(accounts, "member").select(
        "cardnumber", "member", "base_points", "status_points", "last_update")


def accounts_by_member(accounts: DataFrame, ids: DataFrame) -> DataFrame:
    return accounts.join(ids.select("member"), "member", "left_semi")


def purchases_by_card(purchases: DataFrame, members: DataFrame, cards: DataFrame) -> DataFrame:
    """All purchases on each asked card.

    The card-to-member side is small (one row per asked, known card) while a
    single member may own a large share of the purchases, so the purchases
    are the streamed side and are never grouped by member.
    """
    return purchases.join(card_members(members, cards), "member").select(
        "cardnumber", *purchases.columns)


def treatments_by_card(treatments: DataFrame, members: DataFrame, cards: DataFrame) -> DataFrame:
    return card_members(members, cards).join(treatments, "member").select(
        "cardnumber", "member", "partner", "headline", "assigned")


def treatments_by_member(treatments: DataFrame, ids: DataFrame) -> DataFrame:
    return treatments.join(ids.select("member"), "member", "left_semi")


def resolve_cards(requests: DataFrame, members: DataFrame) -> DataFrame:
    """Each decoded purchase request with the member id behind its card (null if unknown)."""
    owners = members.select("cardnumber", F.col("id").alias("member")).dropDuplicates(["cardnumber"])
    return requests.join(owners, "cardnumber", "left")
