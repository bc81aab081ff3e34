"""Following redirect pages to the pages they finally lead to.

Redirects form chains of any length, and some lead in a circle.  Each one is a
pointer from a page to the next.  In every round all pointers are joined with
themselves, which doubles their reach, so chains of a million redirects take
twenty rounds.  A pointer that still has not left the redirects after passing
more of them than exist runs in a circle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledeworks.session import shared_dir


def title_key(title: Column) -> Column:
    """Title comparison form: '_' as space, spaces trimmed and collapsed,
    first character upper-cased."""
    k = F.regexp_replace(F.btrim(F.replace(title, F.lit("_"), F.lit(" ")), F.lit(" ")), " {2,}", " ")
    return F.concat(F.upper(F.substring(k, 1, 1)), F.substr(k, F.lit(2)))


def ids_by_key(titles: DataFrame) -> DataFrame:
    """The page that each title key names: key, page_id.  Of pages with equal
    keys (``titles`` has the columns id and title) the smallest id counts; an
    empty key names none."""
    keyed = titles.select(title_key(F.col("title")).alias("key"), "id").where("key <> ''")
    return keyed.groupBy("key").agg(F.min("id").alias("page_id"))


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Where each pointer finally leads: id, last, hops.

    ``pointers`` has one row for each redirect: id, next (the page it points
    to, null if there is none).  ``last`` is the first page on the way that is
    no redirect, and ``hops`` counts the redirects passed.  Both are null where
    the way ends at a missing page or never ends."""
    shared_dir(pointers.sparkSession)
    # A pointer is open while ``next`` may be another redirect.
    state = pointers.select("id", "next", F.lit(1).cast("long").alias("hops"), F.col("next").isNotNull().alias("open")).checkpoint()
    reach, redirects = 1, state.count()
    while reach <= 2 * redirects and not state.where("open").isEmpty():
        onward = state.select(F.col("id").alias("next"), F.col("next").alias("then"), F.col("hops").alias("more"), F.col("open").alias("on"))
        known = F.col("on").isNotNull()
        step = state.where("open").join(onward, "next", "left").select(
            "id", F.when(known, F.col("then")).otherwise(F.col("next")).alias("next"),
            F.when(known, F.col("hops") + F.col("more")).otherwise(F.col("hops")).alias("hops"),
            F.coalesce("on", F.lit(False)).alias("open"),
        )
        state = state.where("not open").unionByName(step).checkpoint()
        reach *= 2
    found = ~F.col("open") & F.col("next").isNotNull()
    return state.select("id", F.when(found, F.col("next")).alias("last"), F.when(found, F.col("hops")).cast("int").alias("hops"))


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """One row per redirect page: id, title, target_id, target_title, hops.

    ``pages`` has the current pages: id, title, is_redirect and
    redirect_title.  A target is a title up to its first '#'."""
    names = ids_by_key(pages)
    target = title_key(F.substring_index("redirect_title", "#", 1))
    redirects = pages.where("is_redirect").select("id", "title", target.alias("key"))
    pointers = redirects.join(names, "key", "left").select("id", F.col("page_id").alias("next"))
    ends = follow_pointers(pointers)
    titles = pages.select(F.col("id").alias("last"), F.col("title").alias("target_title"))
    found = redirects.select("id", "title").join(ends, "id").join(titles, "last", "left")
    return found.select("id", "title", F.col("last").alias("target_id"), "target_title", "hops")
