"""Column expressions. Everything here is a native Catalyst expression, so it runs inside whole-stage
code generation (or as an interpreted higher-order function) on the executors; no Python per row."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedtables.functions import labels as L


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- lists -------------------------------------------------------------------------------------------

def first_match(array: str | Column, predicate: Callable[[Column], Column]) -> Column:
    """The first element of ``array`` (list order) for which ``predicate`` holds; NULL when none or no list."""
    return F.get(F.filter(col_of(array), predicate), 0)


def first_match_field(array: str | Column, predicate: Callable[[Column], Column],
                      field: Callable[[Column], Column], default=None) -> Column:
    """A field of the first matching element. ``default`` applies only when nothing matches: a matched
    element whose field is NULL stays NULL."""
    hit = first_match(array, predicate)
    value = field(hit)
    if default is None:
        return value
    return F.when(hit.isNull(), F.lit(default)).otherwise(value)


def named_value(array: str | Column, name: str, name_field: str = "action_type",
                value_field: str = "value", default=None) -> Column:
    """Value of the first name/value element called ``name`` (names may repeat; the first wins)."""
    return first_match_field(array, lambda x: x[name_field] == F.lit(name), lambda x: x[value_field], default)


def array_total(array: str | Column, value: Callable[[Column], Column], dtype: str = "decimal(28,4)") -> Column:
    """Sum of ``value(element)`` over a list; NULL values and an empty or NULL list count as 0."""
    zero = F.lit(0).cast(dtype)
    return F.aggregate(F.coalesce(col_of(array), F.array()), zero,
                       lambda acc, x: (acc + F.coalesce(value(x), F.lit(0))).cast(dtype))


# --- commission split --------------------------------------------------------------------------------

def commission_split(commissions: str | Column, main_email: str = L.MAIN_EMAIL) -> dict[str, Column]:
    """Split a sale's commission list among the main account, the producer, the add-on and the rest.

    * main user: the first entry whose e-mail equals ``main_email`` exactly;
    * add-on: the first entry with source ADDON;
    * producer: the first PRODUCER entry whose e-mail is not the main one (a NULL e-mail is not);
    * others: the list total (NULL as 0) minus those three; NULL when any of them is NULL.

    A matched NULL value stays NULL; no match gives 0 (currency ``'0'``).
    """
    arr = col_of(commissions)
    main = first_match(arr, lambda x: x["user"]["email"] == F.lit(main_email))
    addon = first_match(arr, lambda x: x["source"] == F.lit("ADDON"))
    producer = first_match(arr, lambda x: (x["source"] == F.lit("PRODUCER"))
                           & ~x["user"]["email"].eqNullSafe(F.lit(main_email)))
    zero = F.lit(0).cast("decimal(18,4)")

    def amount(hit: Column) -> Column:
        return F.when(hit.isNull(), zero).otherwise(hit["commission"]["value"])

    main_value, addon_value, producer_value = amount(main), amount(addon), amount(producer)
    total = array_total(arr, lambda x: x["commission"]["value"])
    others = (total - (addon_value + producer_value + main_value)).cast("decimal(18,4)")
    return {
        "purchase_offer_price_main_user": main_value.cast("decimal(18,4)"),
        "purchase_offer_currency_code": F.when(main.isNull(), F.lit("0"))
                                         .otherwise(main["commission"]["currency_code"]),
        "purchase_addon_tax": addon_value.cast("decimal(18,4)"),
        "purchase_offer_price_producer": producer_value.cast("decimal(18,4)"),
        "purchase_offer_price_coproducers_affiliates": others,
    }


# --- keys and text -----------------------------------------------------------------------------------

def composite_key(*cols: str | Column) -> Column:
    """Concatenation with no separator, on the stored text (NULL parts are skipped)."""
    return F.concat_ws("", *[col_of(c) for c in cols])


def region_of(place: str | Column) -> Column:
    """``'City, State (state)'`` -> ``'State'``; NULL when there is no ``', '`` part."""
    return F.replace(F.get(F.split(col_of(place), ", "), 1), F.lit(" (state)"), F.lit(""))


def first_non_empty(*cols: str | Column) -> Column:
    """The first argument that is neither NULL nor the empty string."""
    return F.coalesce(*[F.nullif(col_of(c), F.lit("")) for c in cols])


def normalized_text(c: str | Column, case: str = "lower") -> Column:
    trimmed = F.trim(col_of(c))
    return F.lower(trimmed) if case == "lower" else F.upper(trimmed)


# --- clocks ------------------------------------------------------------------------------------------

def from_epoch_ms(ms: str | Column, shift_ms: int = 0, zero_is_null: bool = True) -> Column:
    """Epoch milliseconds -> UTC wall-clock ``timestamp_ntz``, optionally moved by ``-shift_ms``.

    0 means "no date" in the extracts and gives NULL, as does NULL. Needs a UTC session.
    """
    ms = col_of(ms)
    value = F.timestamp_millis(ms - F.lit(shift_ms)) if shift_ms else F.timestamp_millis(ms)
    value = value.cast("timestamp_ntz")
    return F.when(ms != 0, value) if zero_is_null else value


def local_order_time(ms: str | Column) -> Column:
    """Order and approval times: epoch ms at a fixed UTC-3, 0 or NULL as NULL."""
    return from_epoch_ms(ms, L.LOCAL_OFFSET_MS)


def order_day(ms: str | Column) -> Column:
    """Date of the order at UTC-3."""
    return F.to_date(local_order_time(ms))


def order_month(ms: str | Column) -> Column:
    """First day of the order month at UTC-3."""
    return F.trunc(order_day(ms), "month")


def to_epoch_ms(ts: str | Column) -> Column:
    return F.unix_millis(col_of(ts))


def iso_instant(text: str | Column) -> Column:
    """Parse ``2026-03-04T15:22:10+0000`` (offset respected) or a bare date; unparsable text is NULL.
    The result is a UTC wall-clock ``timestamp_ntz`` (UTC session)."""
    return col_of(text).try_cast("timestamp").cast("timestamp_ntz")


def iso_text(ts: str | Column) -> Column:
    """Print a UTC timestamp as ``yyyy-MM-ddTHH:mm:ss+0000``."""
    return F.concat(F.date_format(col_of(ts), "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+0000"))


def day_stamp(ts: str | Column, hour: int = 7) -> Column:
    """The UTC day of ``ts`` at ``hour``:00, so that every fetch of one day shares a key."""
    day = F.to_date(col_of(ts))
    return (F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.lit(hour), F.lit(0), F.lit(0)))


def utc_ntz(ts: str | Column) -> Column:
    """An instant as UTC wall clock (UTC session)."""
    return col_of(ts).cast("timestamp_ntz")


def percent_to_fraction(c: str | Column, scale: int = 8) -> Column:
    return F.round(col_of(c) / F.lit(100), scale).cast(f"decimal(18,{scale})")


def convert_currency(amount: str | Column, rate: str | Column) -> Column:
    """amount x rate, rounded half up to 4 decimals; NULL when either is NULL."""
    return F.round(col_of(amount) * col_of(rate), 4).cast("decimal(18,4)")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL on a NULL or zero denominator."""
    den = col_of(den)
    return F.when(den != 0, col_of(num).cast("double") / den.cast("double"))


# --- labels ------------------------------------------------------------------------------------------

def recode(c: str | Column, mapping: Mapping[str, str], default: str) -> Column:
    """Exact code -> label through a literal map; unknown codes and NULL give ``default``."""
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col_of(c)), F.lit(default))


def classify(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Ordered rules: the first condition that holds gives its label."""
    out = None
    for cond, label in rules:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def payment_type_label(code: str | Column) -> Column:
    return recode(code, L.PAYMENT_TYPE_LABELS, L.OTHER_PAYMENT_TYPE)


def payment_mode_label(mode: str | Column, installments: str | Column) -> Column:
    mode, inst = col_of(mode), col_of(installments)
    return classify([
        (mode == "SUBSCRIPTION", L.MODE_SUBSCRIPTION),
        (inst == 1, L.MODE_SINGLE_PAYMENT),
        (mode == "SMART_INSTALLMENT", L.MODE_SMART_INSTALLMENT),
        (mode == "BILLET_INSTALLMENT", L.MODE_BILLET_INSTALLMENT),
        (mode.isin("INVOICE", "NOT_DEFINED"), L.MODE_OTHERS),
    ], L.MODE_INSTALMENTS)
