"""Finding where the columns of report exports are, for exports whose columns have moved.

The names and order of the fields are known, their positions aren't.  Column titles
show where text starts, since both stand at the left of a column.  Numbers stand at the
right, and may start left of their title.  So a number's column starts where the fewest
lines have a value running across, as close as possible to the title before.
"""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlake.functions.text import WS_CLASS, starts_with_any, strip_ws
from profitlake.schemas import PROFITABILITY_REPORT, ReportLayout


def title_cells(line: str) -> list[tuple[int, int]]:
    """Position of the first and last character of every title; two blanks part them."""
    return [(cell.start() + 1, cell.end()) for cell in re.finditer(r"\S+(?: \S+)*", line)]


def number_places(title: str, known: ReportLayout) -> dict[str, range]:
    """Where the column of each number may start: behind the title before, up to its own.

    Empty if the line ``title`` doesn't have a title for each field.
    """
    names, cells = [name for name, _, _ in known.fields], title_cells(title)
    if len(cells) != len(names):
        return {}
    return {name: range(before + 1, first + 1) for name, (_, before), (first, _)
            in zip(names[1:], cells, cells[1:]) if name in known.number_fields}


def count_crossed(lines: DataFrame, known: ReportLayout, places: dict[str, range]) -> tuple[str, dict[int, int]]:
    """The most frequent title line, and how many lines of data have a value running across each place.

    Numbers leave few patterns of blanks before their titles, so lines are first counted by pattern.
    """
    text, line = strip_ws(F.col("line")), F.col("line")
    data = (text != "") & ~starts_with_any(text, known.banners)
    filled = WS_CLASS.replace("[", "[^", 1)
    patterns = [F.when(data, F.regexp_replace(F.substring(line, between.start - 1, len(between) + 1), filled, "x"))
                .alias(name) for name, between in places.items()]
    alike = lines.groupBy(F.when(text.startswith(known.title_prefix), line).alias("title"), *patterns).count()
    crossed = {place: F.substring(name, place - between.start + 1, 2) == "xx"
               for name, between in places.items() for place in between}
    found = alike.agg(
        F.min(F.when(F.col("title").isNotNull(), F.struct(-F.col("count"), "title"))).alias("title"),
        *(F.sum(F.when(both, F.col("count")).otherwise(0)).alias(str(place)) for place, both in crossed.items())).first()
    return found.title.title, {place: found[str(place)] for place in crossed}


def find_layout(lines: DataFrame, known: ReportLayout = PROFITABILITY_REPORT) -> ReportLayout:
    """``known`` with the field positions that the exports' ``lines`` have.

    All exports must share their layout; of several title lines the most frequent one
    counts.  Raises ``ValueError`` if it doesn't have a title for each field.
    """
    some = lines.where(strip_ws(F.col("line")).startswith(known.title_prefix)).select("line").first()
    title, places, crossed = some.line if some else "", None, {}
    # Every page repeats the titles, so any of them mostly tells the places; if not, they are counted again.
    while title and places != number_places(title, known):
        places = number_places(title, known)
        title, crossed = count_crossed(lines, known, places)
    cells, names = title_cells(title), [name for name, _, _ in known.fields]
    if len(cells) != len(names):
        raise ValueError(f"the exports have {len(cells)} column titles, not {len(names)}")

    starts = {name: first for name, (first, _) in zip(names, cells)}
    starts |= {name: min(between, key=crossed.get) for name, between in places.items()}
    ends = [*list(starts.values())[1:], None]
    return replace(known, fields=tuple((name, start, end and end - start)
                                       for (name, start), end in zip(starts.items(), ends)))
