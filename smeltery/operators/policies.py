"""Row filters and column masks based on a reader's group membership.

Policies only redact the returned data. They do not prevent direct access to the underlying files,
which must be restricted through storage permissions.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.columns import all_of


@dataclass(frozen=True)
class Restriction:
    """A filter or mask function on one column, and the groups it applies to.

    It applies to members of `only_for`, or to everyone if that is empty, except for members of `exempt`.
    """

    column: str
    function: Callable[[Column], Column]
    exempt: tuple[str, ...] = ()
    only_for: tuple[str, ...] = ()

    def binds(self, groups: Collection[str]) -> bool:
        """Return whether the restriction applies to a reader in `groups`."""
        if isinstance(groups, str):
            raise TypeError("groups must be a collection of names, not one name")
        member_of = set(groups)
        return member_of.isdisjoint(self.exempt) and not (
            self.only_for and member_of.isdisjoint(self.only_for)
        )


@dataclass(frozen=True)
class Policy:
    """An access policy: `filters` control which rows are visible and `masks` redact column values."""

    filters: tuple[Restriction, ...] = ()
    masks: tuple[Restriction, ...] = ()

    def apply(self, df: DataFrame, groups: Collection[str]) -> DataFrame:
        """Filter `df` on unmasked values, then mask it, for a reader in `groups`. Skip masks on missing columns."""
        input_cols = {name.lower() for name in df.columns}
        return df.filter(self.admits(groups)).withColumns(
            {
                mask.column: self.shown(mask.column, groups)
                for mask in self.masks
                if mask.column.lower() in input_cols
            }
        )

    def admits(self, groups: Collection[str]) -> Column:
        """Return a predicate that selects the rows visible to a reader in `groups`."""
        return all_of(
            rule.function(F.col(rule.column))
            for rule in self.filters
            if rule.binds(groups)
        )

    def shown(self, column: str, groups: Collection[str]) -> Column:
        """Return `column` masked for a reader in `groups`."""
        value = F.col(column)
        for mask in self.masks:
            if mask.column == column and mask.binds(groups):
                value = mask.function(value)
        return value

    def without_mask(self, column: str) -> "Policy":
        """Return a copy of the policy with `column` unmasked."""
        return replace(
            self, masks=tuple(mask for mask in self.masks if mask.column != column)
        )

    def without_filters(self) -> "Policy":
        """Return a copy of the policy with no row filters."""
        return replace(self, filters=())

    def __add__(self, other: "Policy") -> "Policy":
        return Policy(self.filters + other.filters, self.masks + other.masks)

    @property
    def groups(self) -> list[str]:
        """The sorted names of all groups referenced by the policy."""
        return sorted(
            {
                group
                for rule in (*self.filters, *self.masks)
                for group in (*rule.exempt, *rule.only_for)
            }
        )


def reader_profiles(memberships_df: DataFrame, policy: Policy) -> DataFrame:
    """Return each `reader_name` with a `profile`: the sorted array of their groups that the policy references."""
    policy_group = F.when(F.col("group_name").isin(policy.groups), F.col("group_name"))
    return memberships_df.groupBy("reader_name").agg(
        F.sort_array(F.collect_set(policy_group)).alias("profile")
    )


def visible_rows_by_profile(df: DataFrame, policy: Policy, column: str) -> DataFrame:
    """Return one row for each possible `profile` and input row visible to it, with `column` masked for that profile.

    Readers with the same profile see the same data, so an audit takes one scan regardless of the number of readers.
    """
    profiles = [
        profile
        for size in range(len(policy.groups) + 1)
        for profile in combinations(policy.groups, size)
    ]
    profile_structs = [
        F.struct(
            F.lit(list(profile)).cast("array<string>").alias("profile"),
            policy.shown(column, profile).alias(column),
            policy.admits(profile).alias("_visible"),
        )
        for profile in profiles
    ]
    return (
        df.select(F.inline(F.array(*profile_structs)))
        .filter("_visible")
        .drop("_visible")
    )
