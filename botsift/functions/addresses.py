"""IP addresses compared by value, and the networks that they belong to, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"{OCTET}(?:\.{OCTET}){{3}}"
GROUPS = 8  # of 16 bits in an IPv6 address


def address_and_network(ip: Column) -> Column:
    """A struct of `address`, alike for all spellings of an address, and `network`, its /24 or /64; null if ip is no address.

    Surrounding spaces don't matter. The network is written in the short form, such as `172.16.0.0/24` or `fd3c:1::/64`.
    """
    def of_v4(text: Column) -> Column:
        return F.struct(text.alias("address"), F.concat(F.substring_index(text, ".", 3), F.lit(".0/24")).alias("network"))

    def expanded(text: Column) -> Column:
        """The eight groups with four digits each; null if there are too few, too many or other characters."""
        def groups(part: Column) -> Column:
            return F.when(part == "", F.array().cast("array<string>")).otherwise(F.split(part, ":", -1))

        halves = F.split(text, "::", -1)
        left, right = groups(F.get(halves, 0)), F.when(F.size(halves) == 2, groups(F.get(halves, 1))).otherwise(F.array().cast("array<string>"))
        given = F.size(left) + F.size(right)
        whole = F.when(F.size(halves) == 1, given == GROUPS).otherwise((F.size(halves) == 2) & (given < GROUPS))
        every = F.concat(left, F.array_repeat(F.lit("0"), F.greatest(GROUPS - given, F.lit(0))), right)
        return F.when(whole & F.forall(every, lambda group: group.rlike(r"\A[0-9a-f]{1,4}\z")), F.transform(every, lambda group: F.lpad(group, 4, "0")))

    def of_v6(groups: Column) -> Column:
        # The last four groups are zero, so the zeros before them join the longest run, which `::` stands for.
        prefix = F.regexp_replace(F.array_join(F.slice(groups, 1, GROUPS // 2), ":"), r"(?:(?:^|:)0000)+\z", "")
        return F.struct(F.array_join(groups, ":").alias("address"), F.concat(F.regexp_replace(prefix, r"(^|:)0{1,3}", "$1"), F.lit("::/64")).alias("network"))

    def once(value: Column, function) -> Column:
        return F.get(F.transform(F.array(value), function), 0)  # evaluates `value` a single time

    text = F.lower(F.trim(ip))
    # An IPv4 address may stand for the last two groups.
    tail = F.regexp_extract(text, rf"\A[0-9a-f:]*:({IPV4})\z", 1)
    numbers = F.transform(F.split(tail, r"\."), lambda octet: octet.cast("int"))
    pair = F.when(tail != "", F.format_string("%02x%02x:%02x%02x", *(F.get(numbers, i) for i in range(4))))
    text6 = F.coalesce(F.concat(F.substring(text, F.lit(1), F.length(text) - F.length(tail)), pair), text)
    return F.when(text.rlike(rf"\A{IPV4}\z"), once(text, of_v4)).otherwise(
        once(expanded(text6), lambda groups: F.when(groups.isNotNull(), of_v6(groups))))
