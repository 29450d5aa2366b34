"""Rule-based labelling of transactions into services, as ordered ``CASE WHEN`` chains.

A rule set is an ordered list of ``PrefixRule``; the first rule that matches wins and the
default label is ``unknown``. Prefixes are case-sensitive and tested on the text as given.
All rules compile to JVM-side expressions, so classification stays inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlekit.functions.text import col_of, strip

UNKNOWN = "unknown"


@dataclass(frozen=True)
class PrefixRule:
    """Give ``label`` when the text starts with one of ``prefixes`` (or with none, if negated)."""

    label: str
    prefixes: tuple[str, ...]
    negate: bool = False

    def matches(self, c: Column) -> Column:
        hit = F.lit(False)
        for p in self.prefixes:
            hit = hit | c.startswith(p)
        if self.negate:
            return c.isNull() | ~hit
        return c.isNotNull() & hit


def prefix_label(c: Column | str, rules: list[PrefixRule], default: str = UNKNOWN) -> Column:
    """Label of the first matching rule, else ``default``."""
    text = col_of(c)
    out = None
    for rule in rules:
        cond = rule.matches(text)
        out = F.when(cond, F.lit(rule.label)) if out is None else out.when(cond, F.lit(rule.label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


# Merchant-site names a QR reference may start with; all belong to the thaivan service.
THAIVAN_SITES = ("BANGKAPI", "SEACON", "SIAM", "UNION", "CENTRAL", "THAMASAT", "SAMUTPRA", "THAIVAN")

# Rule set A: QR report references.
RULE_SET_A = [
    PrefixRule("gameonline", ("SBY", "SQ")),
    PrefixRule("jsk_vending", ("ACMW",), negate=True),
]
# Rule set B: QR workbook references.
RULE_SET_B = [
    PrefixRule("bpos", ("PB", "T2", "00002")),
    PrefixRule("pos", ("17",)),
    PrefixRule("easy", ("M",)),
    PrefixRule("thaivan", THAIVAN_SITES),
]
# Rule set C: QR settlement CSV references (A's game prefixes, then B, then vending).
RULE_SET_C = [
    PrefixRule("gameonline", ("SBY", "SQ")),
    *RULE_SET_B,
    PrefixRule("jsk_vending", ("ACMW", "30010002"), negate=True),
]


@dataclass(frozen=True)
class GatewayRules:
    """Labelling of internal gateway payments by origin, funding source and terminal."""

    origin_labels: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("pos", ("device-POS",)),
        ("bpos", ("site-bpos",)),
        ("thaivan", ("site-mall-north", "site-mall-east", "site-mall-river", "site-mall-park")),
        ("easy", ("site-easy",)),
        ("gameonline", ("site-game-one", "site-game-two")),
        ("jsk_vending", ("site-vending",)),
    )
    partner_wallets: tuple[str, ...] = ("alipay-scb2", "wechat-scb2")
    partner_site: str = "site-foodcourt"
    pos_terminal_prefix: str = "POS"
    vending_wallet: str = "tmnwallet"
    truemoney_wallet: str = "tmnwallet-truemoney"

    def base_label(self, origin: Column) -> Column:
        return prefix_label(origin, [PrefixRule(label, p) for label, p in self.origin_labels])

    def label(self, origin: Column, sof: Column, terminal: Column) -> Column:
        base = self.base_label(origin)
        partner = sof.isin(*self.partner_wallets) & ((base != UNKNOWN) | (origin == self.partner_site))
        pos_terminal = terminal.isNotNull() & terminal.startswith(self.pos_terminal_prefix)
        return (
            F.when(F.coalesce(partner, F.lit(False)), sof)
            .when(pos_terminal, F.lit("pos"))
            .otherwise(base)
        )

    def key_parts(self, svc: Column, sof: Column, ref: Column, gw_ref: Column, ref1: Column, ref2: Column):
        """(condition, parts) pairs in order, and the default parts; svc is appended by the caller."""
        return [
            (svc.isin(*self.partner_wallets), [ref]),
            ((svc == "jsk_vending") & (sof == self.vending_wallet), [ref]),
            (svc.isin("pos", "easy") & (sof == self.truemoney_wallet), [ref, gw_ref]),
            (svc == "pos", [ref1]),
        ], [ref1, ref2]


@dataclass(frozen=True)
class WalletRules:
    """Wallet settlement labelling by exact (merchant, shop) pairs and partner shop prefix."""

    easy_pair: tuple[str, str] = ("010000000000000001001", "S00007")
    pos_pairs: tuple[tuple[str, str], ...] = (
        ("010000000000000001002", "S00105"),
        ("010000000000000002001", "S00312"),
    )
    vending_shop_prefix: str = "M"

    def label(self, merchant: Column, shop: Column, partner_shop: Column) -> Column:
        def pair(p):
            return (merchant == p[0]) & (shop == p[1])

        pos = F.lit(False)
        for p in self.pos_pairs:
            pos = pos | F.coalesce(pair(p), F.lit(False))
        return (
            F.when(F.coalesce(pair(self.easy_pair), F.lit(False)), F.lit("easy"))
            .when(pos, F.lit("pos"))
            .when(F.coalesce(partner_shop.startswith(self.vending_shop_prefix), F.lit(False)), F.lit("jsk_vending"))
            .otherwise(F.lit(UNKNOWN))
        )


# Courier codes in the internal COD export and the service each folds into.
COURIER_ALIASES = {
    "FLSESP": "FLASH", "FLEB": "FLASH",
    "KEXEASY": "KEX", "KEXFRUIT": "KEX", "KERRY": "KEX", "KEXF": "KEX",
}
# Couriers whose COD is reconciled.
RECONCILED_COURIERS = ("POSTSABUY", "FLASH", "KEX")
# Parcel sub-products shipped with the FLASH courier.
FLASH_PRODUCTS = ("FLSESP", "FLE", "FLEB", "FLEF", "FLES", "FLASH", "FLASHBULKY")


def recode_aliases(c: Column | str, aliases: dict[str, str]) -> Column:
    """Fold alias codes into one code; other values pass through unchanged."""
    pairs = []
    for k, v in aliases.items():
        pairs += [F.lit(k), F.lit(v)]
    cc = col_of(c)
    return F.coalesce(F.try_element_at(F.create_map(*pairs), cc), cc)


def membership_label(c: Column | str, values, yes: str, no: str) -> Column:
    """``yes`` when the value is one of ``values``, else ``no`` (null included)."""
    return F.when(F.coalesce(col_of(c).isin(*values), F.lit(False)), F.lit(yes)).otherwise(F.lit(no))


def first_word_label(c: Column | str, prefix: str) -> Column:
    """``prefix`` plus the upper-cased first white-space-separated word; null gives the bare prefix."""
    word = F.regexp_extract(strip(c), r"^(\S+)", 1)
    return F.concat(F.lit(prefix), F.upper(F.coalesce(word, F.lit(""))))
