"""The daily upload: a zipped trade file and a zipped register file that share a symbol and a time of receipt."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    bool_and,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    get,
    greatest,
    isnull,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tallyhouse.functions import jalali, named
from tallyhouse.functions.text import blank_to_null, parse_integer
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.archives import unzip_chunks
from tallyhouse.sources.landed import (
    get_latest_files,
    filter_files_with_owner,
    split_lines,
)
from tallyhouse.sources.scratch import materialize

UPLOAD_KEY = ["symbol", "received_at"]
ACCEPTED = "accepted"

# The headers that the depository's files must have, and the columns that they are stored in; None is not stored.
TRADE_HEADERS = {
    "نماد": None,
    "نماد کدال": None,
    "نام نماد": None,
    "شماره اعلامیه": "ticket",
    "تاریخ معامله": "trade_date",
    "تعداد سهم": "volume",
    "قیمت هر سهم": "price",
}
PARTY_LABELS = {"buyer": "خریدار", "seller": "فروشنده"}
PARTY_HEADERS = {
    "کد {}": "{}",
    "کد سهامداری {} تبدیل نشده": None,
    "نام خانوادگی {}": "{}_last_name",
    "نام {}": "{}_first_name",
    "سری شناسنامه {}": None,
    "سریال شناسنامه {}": None,
    "کد ملی {}": "{}_national_id",
    "ش ثبت/ش .شناسنامه {}": None,
    "محل صدور {}": "{}_issue_place",
    "نام پدر {}": None,
    "نوع {}": None,
    "نوع سهام {}": None,
    "کد کارگزار {}": None,
    "نام کارگزار {}": "{}_station",
}
REGISTER_HEADERS = {
    "نماد": None,
    "نماد کدال": None,
    "تاریخ گزارش": "report_date",
    "کد سهامداری": "holder",
    "کدسهامداری تبدیل نشده": None,
    "سهام کل": "shares",
    "سهام سپرده": None,
    "سهام غیرسپرده": None,
    "نام خانوادگی": "last_name",
    "نام": "first_name",
    "fullName": "full_name",
    "کد ملی": "national_id",
    "شماره ثبت/شناسنامه": None,
    "تاریخ تولد": "birth_date",
    "نام پدر": "father_name",
    "محل صدور": "issue_place",
    "سری": None,
    "سریال": None,
    "جنسیت": None,
    "نوع": None,
    "نوع سهامدار": None,
    "نوع سهام": None,
    "شناسه ملی": "legal_id",
    "فرمت قدیم کد سهامداری": None,
    "سود کدهای وثیقه": None,
}


@dataclass(frozen=True)
class Layout:
    """One of an upload's two files. Its ``day``, ``integers`` and holder ``codes`` must be valid on every line."""

    kind: str
    headers: dict[str, str | None]
    day: str
    integers: tuple[str, ...]
    codes: tuple[str, ...]

    def typed(self, column: str, text: Column) -> Column:
        """A field's text as the type that its column is stored in."""
        if column == self.day:
            return jalali.parse(text)
        return parse_integer(text) if column in self.integers else blank_to_null(text)


TRADE_FILE_LAYOUT = Layout(
    kind="upload_trades",
    headers=TRADE_HEADERS
    | {
        header.format(word): column and column.format(party)
        for party, word in PARTY_LABELS.items()
        for header, column in PARTY_HEADERS.items()
    },
    day="trade_date",
    integers=("ticket", "volume", "price"),
    codes=("buyer", "seller"),
)
REGISTER_FILE_LAYOUT = Layout(
    "upload_register",
    REGISTER_HEADERS,
    "report_date",
    integers=("shares",),
    codes=("holder",),
)


@dataclass(frozen=True)
class Uploads:
    """The typed lines of all uploads, and one verdict per upload with the ``days`` that it brings."""

    trade_lines: DataFrame
    register_lines: DataFrame
    verdicts: DataFrame

    def days(self) -> DataFrame:
        """Each symbol-day of the accepted uploads, with the time of the last one that brings it."""
        return (
            self.verdicts.where(col("verdict") == ACCEPTED)
            .select(*UPLOAD_KEY, explode("days").alias("business_date"))
            .groupBy("symbol", "business_date")
            .agg(F.max("received_at").alias("received_at"))
        )

    def lines(self, days: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The distinct trades and register rows of some ``days``, each under the received_at of its upload."""
        return _filter_lines_by_days(
            self.trade_lines, days, TRADE_FILE_LAYOUT
        ), _filter_lines_by_days(self.register_lines, days, REGISTER_FILE_LAYOUT)

    def trades(self, days: DataFrame) -> DataFrame:
        """The distinct trades of some of the ``days``, in the stored layout."""
        return _filter_lines_by_days(
            self.trade_lines, days, TRADE_FILE_LAYOUT
        ).withColumnRenamed("received_at", "uploaded_at")

    def register(self, days: DataFrame) -> DataFrame:
        """The distinct register rows of some of the ``days``, in the stored layout."""
        return _filter_lines_by_days(
            self.register_lines, days, REGISTER_FILE_LAYOUT
        ).drop("received_at")


def read_uploads(landed: DataFrame) -> Uploads:
    """Unzip, type and check all uploads. Of two files of one kind in an upload, the higher file_id counts."""
    files = get_latest_files(
        filter_files_with_owner(
            landed, TRADE_FILE_LAYOUT.kind, REGISTER_FILE_LAYOUT.kind
        ),
        ["kind", "ref_key", "received_at"],
    )
    origins = files.select(
        "file_id", "kind", col("ref_key").alias("symbol"), "received_at"
    )
    # Written out so that each archive is inflated once, and the chunks of a large one are parsed by many tasks.
    chunks, origins = run_concurrently(
        landed.sparkSession,
        lambda: materialize(unzip_chunks(files)),
        lambda: materialize(origins),
    )
    typed = (
        partial(materialize, _parse_lines(chunks, origins, layout))
        for layout in (TRADE_FILE_LAYOUT, REGISTER_FILE_LAYOUT)
    )
    trades, register = run_concurrently(landed.sparkSession, *typed)
    checks = _aggregate_file_checks(trades, TRADE_FILE_LAYOUT, "trades").join(
        _aggregate_file_checks(register, REGISTER_FILE_LAYOUT, "register"),
        UPLOAD_KEY,
        "full",
    )
    verdicts = checks.select(
        *UPLOAD_KEY,
        _validation_verdict(col("trades"), col("register")).alias("verdict"),
        when(~col("trades.is_broken"), col("trades.lines")).alias("trade_lines"),
        when(~col("register.is_broken"), col("register.lines")).alias("register_lines"),
        col("trades.days").alias("days"),
    )
    return Uploads(trades, register, materialize(verdicts))


def compute_loaded_day_totals(
    trades: DataFrame, register: DataFrame, uploaded_days: DataFrame
) -> DataFrame:
    """Control totals of every stored symbol-day, and whether it came from an upload."""
    day = ["symbol", "business_date"]
    uploaded = uploaded_days.select(*day, lit(True).alias("from_upload"))

    def totals(
        rows: DataFrame, day_column: str, identity: str, **measures: Column
    ) -> DataFrame:
        """Delivered rows with one identity are copies. Uploaded ones were stored without repeats, so each counts."""
        ways = {
            f"{name}_{way.__name__}": way(value)
            for name, value in measures.items()
            for way in (F.sum, F.max)
        }
        is_uploaded = col("from_upload")
        chosen = {
            name: when(is_uploaded, col(f"{name}_sum")).otherwise(col(f"{name}_max"))
            for name in measures
        }
        return (
            rows.groupBy("symbol", col(day_column).alias("business_date"), identity)
            .agg(*named(ways))
            .groupBy(*day)
            .agg(
                count("*").alias(f"{identity}_count"),
                *[F.sum(name).alias(name) for name in ways],
            )
            .join(uploaded, day, "left")
            .withColumns(chosen)
            .fillna({"from_upload": False})
        )

    volume = col("volume")
    traded = totals(
        trades,
        "trade_date",
        "ticket",
        trade_count=lit(1),
        volume=volume,
        traded_value=volume * col("price"),
    )
    held = totals(register, "report_date", "holder", shares=col("shares"))
    return (
        traded.join(held, [*day, "from_upload"], "full")
        .select(
            *day,
            "trade_count",
            "volume",
            "traded_value",
            "holder_count",
            "shares",
            "from_upload",
        )
        .fillna(0)
    )


def _parse_lines(chunks: DataFrame, origins: DataFrame, layout: Layout) -> DataFrame:
    """One typed row per data line. A chunk without lines keeps one row, on which ``is_line`` is false."""
    stored = {column: header for header, column in layout.headers.items() if column}
    headed = chunks.join(
        origins.where(col("kind") == layout.kind), "file_id"
    ).withColumn("names", split(trim("header"), r" *\| *"))
    located = headed.withColumns(
        {
            "has_headers": size(array_except(lit(list(layout.headers)), "names")) == 0,
            "indexes": transform(
                lit(list(stored.values())),
                lambda header: array_position("names", header).cast("int") - 1,
            ),
        }
    )
    about_file = [*UPLOAD_KEY, "is_broken", "has_headers"]
    lines = located.select(
        *about_file, "indexes", explode_outer(split_lines("text")).alias("line")
    )
    record = [
        layout.typed(column, get("fields", col("indexes")[index])).alias(column)
        for index, column in enumerate(stored)
    ]
    return lines.withColumn("fields", split("line", r"\|")).select(
        *about_file, col("line").isNotNull().alias("is_line"), *record
    )


def _filter_lines_by_days(
    lines: DataFrame, days: DataFrame, layout: Layout
) -> DataFrame:
    wanted = lookup_join(
        lines,
        days.withColumnRenamed("business_date", layout.day),
        [*UPLOAD_KEY, layout.day],
        "left_semi",
    )
    return wanted.drop("is_broken", "has_headers", "is_line").distinct()


def _aggregate_file_checks(lines: DataFrame, layout: Layout, name: str) -> DataFrame:
    lacks_value = greatest(
        *[isnull(column) for column in (layout.day, *layout.integers, *layout.codes)]
    )
    return lines.groupBy(*UPLOAD_KEY).agg(
        struct(
            bool_or("is_broken").alias("is_broken"),
            count_if("is_line").alias("lines"),
            bool_and("has_headers").alias("has_headers"),
            bool_or(col("is_line") & lacks_value).alias("has_bad_value"),
            sort_array(collect_set(layout.day)).alias("days"),
        ).alias(name)
    )


def _validation_verdict(trades: Column, register: Column) -> Column:
    return (
        when(trades.isNull() | register.isNull(), "missing_file")
        .when(trades["is_broken"] | register["is_broken"], "unreadable")
        .when(trades["lines"] == 0, "empty_trades")
        .when(register["lines"] == 0, "empty_register")
        .when(~trades["has_headers"], "trades_header")
        .when(~register["has_headers"], "register_header")
        .when(trades["has_bad_value"] | register["has_bad_value"], "bad_value")
        .when(trades["days"] != register["days"], "date_mismatch")
        .otherwise(ACCEPTED)
    )
