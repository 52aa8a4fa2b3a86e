"""Private-address test for caller IPs, as Spark column expressions.

An address counts as internal when the text, exactly as stored, is a valid IPv4 or IPv6
address inside one of the private or special-purpose ranges below. Host names, padded or
malformed text and null give false. An IPv4-mapped IPv6 address is judged by its IPv4 part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# IPv4 private and special-purpose ranges: (network, prefix length).
IPV4_PRIVATE = [
    ("0.0.0.0", 8),
    ("10.0.0.0", 8),
    ("127.0.0.0", 8),
    ("169.254.0.0", 16),
    ("172.16.0.0", 12),
    ("192.0.0.0", 24),
    ("192.0.2.0", 24),
    ("192.168.0.0", 16),
    ("198.18.0.0", 15),
    ("198.51.100.0", 24),
    ("203.0.113.0", 24),
    ("240.0.0.0", 4),
]
# Addresses inside the ranges above that are nevertheless public.
IPV4_EXCEPTIONS = [("192.0.0.9", 32), ("192.0.0.10", 32)]

# IPv6 private and special-purpose ranges: (network, prefix length).
IPV6_PRIVATE = [
    ("::", 128),
    ("::1", 128),
    ("64:ff9b:1::", 48),
    ("100::", 64),
    ("2001::", 23),
    ("2001:db8::", 32),
    ("2002::", 16),
    ("fc00::", 7),
    ("fe80::", 10),
]
# Networks inside 2001::/23 that are globally reachable.
IPV6_EXCEPTIONS = [
    ("2001:1::1", 128),
    ("2001:1::2", 128),
    ("2001:3::", 32),
    ("2001:4:112::", 48),
    ("2001:20::", 28),
    ("2001:30::", 28),
]

_OCTET = r"(0|[1-9][0-9]{0,2})"
_IPV4_RE = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
_HEX = r"[0-9A-Fa-f]{1,4}"


def _v4_int(text: Column) -> Column:
    """32-bit value of a dotted quad, null unless every octet is a valid 0-255 number."""
    octets = [F.regexp_extract(text, _IPV4_RE, i).cast("long") for i in range(1, 5)]
    valid = text.rlike(_IPV4_RE)
    for o in octets:
        valid = valid & (o <= 255)
    value = octets[0] * (1 << 24) + octets[1] * (1 << 16) + octets[2] * (1 << 8) + octets[3]
    return F.when(valid, value)


def _v4_net(addr: str) -> int:
    a, b, c, d = (int(x) for x in addr.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def _in_v4(value: Column, net: str, prefix: int) -> Column:
    shift = 32 - prefix
    return F.shiftright(value, shift) == (_v4_net(net) >> shift)


def _v4_private(value: Column) -> Column:
    inside = F.lit(False)
    for net, prefix in IPV4_PRIVATE:
        inside = inside | _in_v4(value, net, prefix)
    for net, prefix in IPV4_EXCEPTIONS:
        inside = inside & ~_in_v4(value, net, prefix)
    return inside


def _v6_groups(addr: str) -> list[int]:
    """Eight 16-bit groups of an IPv6 network literal (literals above only)."""
    head, _, tail = addr.partition("::")
    left = [int(h, 16) for h in head.split(":") if h]
    right = [int(h, 16) for h in tail.split(":") if h]
    return left + [0] * (8 - len(left) - len(right)) + right


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Keeps the expression tree small when a derived value is used many times.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _v6_parts(text: Column) -> Column:
    """Struct of ``left`` and ``right`` hextet texts around ``::`` and the IPv4 tail value."""
    has_v4_tail = text.contains(".")
    v4_tail = F.regexp_extract(text, r"([^:]*)$", 1)
    body = F.when(has_v4_tail, F.regexp_replace(text, r"^(.*:)[^:]*$", "$10:0")).otherwise(text)
    halves = F.split(body, "::", -1)
    return F.struct(
        halves.alias("halves"),
        F.when(has_v4_tail, _v4_int(v4_tail)).alias("tail"),
        has_v4_tail.alias("has_tail"),
    )


def _split_groups(txt: Column) -> Column:
    return F.when(txt == "", F.array().cast("array<string>")).otherwise(F.split(txt, ":", -1))


def _v6_value(parts: Column) -> Column:
    """Array of eight group values, or null when the text is not a valid IPv6 address."""
    halves = parts["halves"]
    double = F.size(halves) - 1
    left = _split_groups(halves[0])
    right = F.when(double == 1, _split_groups(halves[1])).otherwise(F.array().cast("array<string>"))
    n = F.size(left) + F.size(right)
    ok = (
        ((double == 0) & (n == 8) | (double == 1) & (n <= 7))
        & F.forall(F.concat(left, right), lambda h: h.rlike(rf"^{_HEX}\z"))
        & (~parts["has_tail"] | parts["tail"].isNotNull())
    )
    zeros = F.array_repeat(F.lit("0"), F.greatest(F.lit(0), 8 - n))
    groups = F.transform(F.concat(left, zeros, right), lambda h: F.conv(h, 16, 10).cast("long"))
    tail = parts["tail"]
    groups = F.when(
        parts["has_tail"],
        F.concat(F.slice(groups, 1, 6), F.array(F.shiftright(tail, 16), tail.bitwiseAND(F.lit(0xFFFF)))),
    ).otherwise(groups)
    return F.when(ok, groups)


def _in_v6(groups: Column, net: str, prefix: int) -> Column:
    want = _v6_groups(net)
    cond = F.lit(True)
    bits = prefix
    for i in range(8):
        if bits <= 0:
            break
        g = F.element_at(groups, i + 1)
        if bits >= 16:
            cond = cond & (g == want[i])
        else:
            shift = 16 - bits
            cond = cond & (F.shiftright(g, shift) == (want[i] >> shift))
        bits -= 16
    return cond


def _v6_private(groups: Column) -> Column:
    g = [F.element_at(groups, i + 1) for i in range(8)]
    mapped = (g[0] == 0) & (g[1] == 0) & (g[2] == 0) & (g[3] == 0) & (g[4] == 0) & (g[5] == 0xFFFF)
    inside = F.lit(False)
    for net, prefix in IPV6_PRIVATE:
        inside = inside | _in_v6(groups, net, prefix)
    for net, prefix in IPV6_EXCEPTIONS:
        inside = inside & ~_in_v6(groups, net, prefix)
    return F.when(mapped, _let(g[6] * 65536 + g[7], _v4_private)).otherwise(inside)


def is_private_ip(text: Column) -> Column:
    """True when ``text`` is a valid IPv4/IPv6 address in a private range, else false."""
    # An IPv6 text may end in a zone id ("%eth0"), which does not change the address.
    addr = F.substring_index(text, "%", 1)
    zone_ok = ~text.contains("%") | text.rlike(r"^[^%]+%[^%]+\z")
    v6 = (
        F.when(addr.rlike(r"^[0-9A-Fa-f:.]+\z") & addr.contains(":") & zone_ok,
               _let(_let(_v6_parts(addr), _v6_value), lambda grp: F.when(grp.isNotNull(), _v6_private(grp))))
    )
    result = F.when(text.rlike(_IPV4_RE), _let(_v4_int(text), _v4_private)).otherwise(v6)
    return F.coalesce(result, F.lit(False))
