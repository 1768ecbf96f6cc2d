"""Bring the spellings of an owner's name together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blightwatch.operators.addresses import folded

# Company forms dropped from the end of a name, while another word is left.
COMPANY_FORMS = ("INC", "LLC", "CORP", "CO", "LTD", "LP")


def folded_owner(name: Column) -> Column:
    """Upper case, without full stops, commas, spare white space and closing company forms; NULL if nothing is left."""
    plain = F.regexp_replace(F.translate(F.upper(name), ",.", " "), r"(?U)\s+", " ")
    short = F.regexp_replace(F.trim(plain), f"( ({'|'.join(COMPANY_FORMS)}))+$", "")
    return F.when(short != "", short)


def violations_by_owner(violations: DataFrame) -> DataFrame:
    """Violation rows, fines and spellings per owner; rows without a name share a NULL owner.

    Every row counts, repeats included.  Rows are summed per spelling first, so a large owner's rows
    are combined before the shuffle and only its few spellings meet in one task.
    """
    spelled = violations.groupBy("ViolName").agg(F.count("*").alias("n"), F.sum("FineAmt").alias("fine"))
    owners = spelled.groupBy(folded_owner(F.col("ViolName")).alias("owner"))
    return owners.agg(F.sum("n").alias("violations"), F.sum("fine").alias("fines"), F.array_sort(F.collect_set("ViolName")).alias("spellings"))


def mailing_addresses(violations: DataFrame) -> DataFrame:
    """Violation rows per owner and mailing address (its text before any coordinates); unnamed owners are left out."""
    address = folded(F.substring_index("MailingAddress", "(", 1)).alias("address")
    spelled = violations.groupBy("ViolName", "MailingAddress").agg(F.count("*").alias("n"))
    named = spelled.select(folded_owner(F.col("ViolName")).alias("owner"), address, "n").where("owner IS NOT NULL")
    return named.groupBy("owner", "address").agg(F.sum("n").alias("violations"))


def shared_address_links(mailed: DataFrame) -> DataFrame:
    """Links (a, b) from each address' first owner to its others: they join the same owners as all pairs would."""
    first = mailed.where("address IS NOT NULL").groupBy("address").agg(F.min("owner").alias("a"))
    return mailed.join(first, "address").select("a", F.col("owner").alias("b")).where("a <> b").distinct()


def owner_groups(mailed: DataFrame, components: DataFrame) -> DataFrame:
    """One row per owner: its group's first name, and the group's owners and violation rows.

    ``components`` names the first owner that each linked owner (node) reaches; an owner without links is a
    group of one.
    """
    sized = mailed.groupBy("owner").agg(F.sum("violations").alias("n"))
    members = sized.join(components.withColumnRenamed("node", "owner"), "owner", "left").select("owner", F.coalesce("component", "owner").alias("owner_group"), "n")
    groups = members.groupBy("owner_group").agg(F.count("*").alias("group_owners"), F.sum("n").alias("group_violations"))
    return members.join(groups, "owner_group").select("owner", "owner_group", "group_owners", "group_violations")


def name_typos(owners: DataFrame) -> DataFrame:
    """Pairs of names one typing error apart, each pair once: owner, typo, owner_violations, typo_violations.

    ``owners`` has one row per owner with its violations.  A typing error is a character inserted, deleted or
    replaced, or two neighbours swapped.  owner is the name with more violations, or the first if equal.

    Each kind of error is an equality join, so no pair is looked at that is not a result: names without one
    character meet whole names; names without the character at one place meet those without the one at the
    same place; and names with two neighbours swapped meet whole names.
    """
    named = owners.where("owner IS NOT NULL").select(F.struct(-F.col("violations"), F.col("owner").alias("name")).alias("own"))
    name = F.col("own.name")
    size = F.length(name)
    places = lambda last: F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    part = lambda start, n: F.substr(name, start, n)
    without = lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1, size))
    swapped = lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1, F.lit(1)), part(i, F.lit(1)), part(i + 2, size))

    whole = named.select(F.col("own").alias("other"), name.alias("key"))
    shorter = named.select("own", F.explode(F.array_distinct(F.transform(places(size), without))).alias("key"))
    gaps = named.select("own", F.posexplode(F.transform(places(size), without)).alias("place", "key"))
    turned = named.select("own", F.explode(F.array_distinct(F.transform(places(size - 1), swapped))).alias("key"))

    other_gaps = gaps.withColumnRenamed("own", "other")
    pairs = shorter.join(whole, "key").select("own", "other")
    pairs = pairs.unionByName(gaps.join(other_gaps, ["key", "place"]).where("own < other").select("own", "other"))
    pairs = pairs.unionByName(turned.join(whole, "key").where("own < other").select("own", "other"))
    ordered = pairs.select(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    count = lambda c: (-F.col(f"{c}.col1")).cast("long")
    return ordered.select(F.col("a.name").alias("owner"), F.col("b.name").alias("typo"), count("a").alias("owner_violations"), count("b").alias("typo_violations"))


def with_shared_address(pairs: DataFrame, mailed: DataFrame) -> DataFrame:
    """Add same_address: whether both names of a pair have a row with the same mailing address."""
    addresses = mailed.where("address IS NOT NULL").select("owner", "address")
    # the rarer name has the fewer addresses to look up
    asked = pairs.select("owner", "typo").join(addresses.withColumnRenamed("owner", "typo"), "typo")
    shared = asked.join(addresses, ["owner", "address"]).select("owner", "typo").distinct().withColumn("shared", F.lit(True))
    return pairs.join(shared, ["owner", "typo"], "left").select(*pairs.columns, F.coalesce("shared", F.lit(False)).alias("same_address"))
