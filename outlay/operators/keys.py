"""Surrogate keys that stay stable across dataset releases.

Entity resolution is rerun for each release, and a new name variant can change any identifier
computed for an entity. A *registry* therefore records the key last assigned to each `alias`: a
name, code or other attribute that identifies the entity. Entities inherit keys from their aliases.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outlay.operators.joins import Lookup
from outlay.operators.ordering import largest
from outlay.sources.scratch import materialize

_KEY_DIGITS = 24


class Keys(NamedTuple):
    """The `entity` to `key` mapping, the registry for the next release, and any merges or splits.

    `changes` maps each `old_key` to every different `key` now assigned to any of its aliases.
    """

    by_entity: Lookup
    registry: DataFrame
    changes: DataFrame


def hash_key(*cols: Column | str) -> Column:
    """Return a deterministic key hashed from the given columns."""
    return F.substring(F.sha2(F.concat_ws("|", *cols), 256), 1, _KEY_DIGITS)


def assign_stable_keys(
    aliases: DataFrame, registry: DataFrame | None, release: int
) -> Keys:
    """Assign a stable key to each entity in `aliases`.

    `aliases` has one row per `alias`, with columns `entity`, `weight` and `since`.

    A merged entity keeps the old key with the highest weight. After a split, the part with the
    highest weight keeps the key. Other entities get a new key, hashed from `release` and their
    oldest alias. Missing aliases stay in the registry with zero weight, so their keys can be
    restored if they reappear.
    """
    aliases = materialize(aliases)
    if registry is None:
        registry = aliases.select("alias", F.col("alias").alias("key"), "weight").limit(
            0
        )
    matches = materialize(
        registry.join(aliases.select("alias", "entity"), "alias")
        .groupBy("entity", F.col("key").alias("old_key"))
        .agg(F.sum("weight").alias("weight"), F.min("alias").alias("alias"))
    )
    best_matches = matches.groupBy("old_key").agg(
        largest("weight", "alias", "entity")["entity"].alias("entity"),
        F.max("weight").alias("weight"),
    )
    reused_keys = best_matches.groupBy("entity").agg(
        largest("weight", "old_key")["old_key"].alias("kept")
    )
    oldest_alias = F.min(F.struct("since", "alias"))["alias"]
    new_keys = aliases.groupBy("entity").agg(
        hash_key(F.lit(release), oldest_alias).alias("fresh")
    )
    candidates = new_keys.join(reused_keys, "entity", "left")
    key_lookup = Lookup(
        candidates.select("entity", F.coalesce("kept", "fresh").alias("key"))
    )

    inactive = registry.join(aliases, "alias", "anti").withColumn("weight", F.lit(0))
    active = key_lookup.join(aliases, ["entity"]).select(*registry.columns)
    changes = key_lookup.join(matches, ["entity"]).filter(
        "old_key != key AND weight > 0"
    )
    return Keys(
        key_lookup, active.unionByName(inactive), changes.select("old_key", "key")
    )
