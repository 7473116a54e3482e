"""Test HTML extraction rules on small pages and compare with a DOM-based reference on the sample data."""

from __future__ import annotations

import itertools
import re
from decimal import ROUND_HALF_UP, Decimal
from html.parser import HTMLParser
from xml.dom import minidom

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, rpad

from kerbflow.extract import pages
from kerbflow.extract.markup import extract_page_texts, parse_html_pages
from kerbflow.loads.cities import load_cities, load_population
from kerbflow.schemas import CITY, CITY_PAGES, POPULATION
from kerbflow.streaming.tables import stream_city_facts
from tests.documents import infobox_header, infobox_row, page
from tests.support import (
    assert_same_rows,
    march_time,
    make_df,
    to_sorted_rows,
    read_stored_rows,
)

DEFAULT_EXPECTED = {
    "country": "Veloria",
    "latitude": 52.52,
    "longitude": 13.405,
    "size": "3.60",
    "year": 2022,
}
NULL_COORDINATES = {"latitude": None, "longitude": None}
FILLER_ROW = infobox_row("Area", "12")

CASES = {
    "usual page": (page(), {}),
    "empty page": (
        "",
        {"country": "Not found", **NULL_COORDINATES, "size": "0.00", "year": 2024},
    ),
    "other label": (page(country_label="Sovereign state"), {"country": "Not found"}),
    "padded label": (page(country_label=" Country"), {"country": "Not found"}),
    "label in a link": (page(country_label="<a>Country</a>"), {}),
    "two links": (page(country="<a>Free</a> <a>Isles</a>"), {"country": "FreeIsles"}),
    "entities": (page(country="&#160;A &amp; B&nbsp;"), {"country": "A & B"}),
    "lone angle bracket": (page(country="A < B"), {"country": "A < B"}),
    "comment and style in a cell": (
        page(country="A <!-- x --> B<style>p {}</style>"),
        {"country": "AB"},
    ),
    "empty cell": (page(country=""), {"country": ""}),
    "bad longitude": (page(geo="52.52; east"), {"longitude": None}),
    "bad latitude": (page(geo="north; 13.4"), NULL_COORDINATES),
    "comma": (page(geo="52.52, 13.4"), NULL_COORDINATES),
    "three parts": (page(geo="1;2;"), NULL_COORDINATES),
    "not a number": (page(geo="NaN; 1"), NULL_COORDINATES),
    "typographic minus": (page(geo="−1.5; 1"), NULL_COORDINATES),
    "nested spans": (
        page(geo="<span>-1.5</span>;&#160;<span>+2</span>"),
        {"latitude": -1.5, "longitude": 2.0},
    ),
    "look-alikes": (
        f"<!-- {page('X', '1;1')} --><script>'{page('X', '1;1')}'</script>{page()}",
        {},
    ),
    "self-closing span": ('<span class="geo"/>1; 2</span>' + page(), NULL_COORDINATES),
    "slash that ends a value": (
        "<span class=geo id=a/>1; 2</span>" + page(),
        {"latitude": 1.0, "longitude": 2.0},
    ),
    "similar class": ('<span class="geo-dec">1; 1</span>' + page(), {}),
    "upper case": (
        re.sub(r"</?\w+", lambda tag: tag[0].upper(), page()).replace('"', "'"),
        {},
    ),
    "unknown marked section": ("<![odd[ x ]]></b><br><img alt='a > b'>" + page(), {}),
    "cut off": (page().partition(",999")[0], {**NULL_COORDINATES, "size": "0.00"}),
    "no year": (page(header="Population"), {"year": 2024}),
    "year zero": (page(header="Population<i>0000</i>"), {"year": 2024}),
    "first cell, whatever its label": (
        page(between=infobox_row("Metro", "6,144,600")),
        {"size": "6.14"},
    ),
    "fallback": (
        page(header="Population (2023)", between=infobox_row("Metro", "6,144,600")),
        {"year": 2023},
    ),
    "fourth row": (
        page(header="Population (2023)", between=FILLER_ROW * 3),
        {"year": 2023},
    ),
    "fifth row": (
        page(header="Population (2023)", between=FILLER_ROW * 4),
        {"size": "0.00", "year": 2023},
    ),
    "footnote": (page(figure="1,964,021<sup>[2]</sup>"), {"size": "19.64"}),
    "other digits": (page(figure="٣٤٥"), {"size": "0.00"}),
    "half below even": (page(figure="1,015,000"), {"size": "1.01"}),
    "half above even": (page(figure="1,245,000"), {"size": "1.25"}),
    "too large for the table": (page(figure="1" + "0" * 14), {"size": None}),
    "too large for a long": (page(figure="9" * 30), {"size": None}),
    "far down a long page": ("<p>text" * 50_000 + page(), {}),
}


@pytest.fixture(scope="module")
def case_facts(spark) -> dict[str, tuple]:
    rows = [
        (page_id, name, None, march_time("27 06:00"), html)
        for page_id, (name, (html, _)) in enumerate(CASES.items())
    ]
    return {
        row[0]: row[3:]
        for row in to_sorted_rows(
            pages.extract_page_facts(make_df(spark, CITY_PAGES, rows))
        )
    }


@pytest.mark.parametrize("name", CASES)
def test_extract_page_facts(case_facts, name):
    expected = {**DEFAULT_EXPECTED, **CASES[name][1]}
    expected["size"] = expected["size"] and Decimal(expected["size"])
    assert case_facts[name] == tuple(expected.values())


def test_footnotes_can_be_stripped(spark):
    pages_df = make_df(
        spark,
        CITY_PAGES,
        [
            (
                1,
                "Aldo",
                None,
                march_time("27 06:00"),
                page(figure="1,964,021<sup>[2]</sup>"),
            )
        ],
    )
    assert to_sorted_rows(
        pages.extract_page_facts(pages_df, strip_footnotes=True).select(
            "population_size"
        )
    ) == [(Decimal("1.96"),)]


def test_nested_table_cells_also_populate_outer_row():
    inner_table = f"<table>{infobox_row('Mayor', ' Ann ')}</table>"
    unrelated_table = f"<table>{infobox_header('Outside')}</table>"
    html = f"{unrelated_table}<table class='wide infobox'><tr><td>{inner_table}</td></tr><tr></tr></table>"
    nested_row = {"header": None, "label": "Mayor", "cell": " Ann "}
    empty_row = dict.fromkeys(["header", "label", "cell"])
    assert extract_page_texts(html)["box_rows"] == [nested_row, nested_row, empty_row]


class DomBuilder(HTMLParser):
    """Build a DOM from HTML. Requires balanced tags, as in the sample pages."""

    def __init__(self, html: str):
        super().__init__()
        self.document = minidom.Document()
        self.root = self.node = self.document.createElement("root")
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = self.node.appendChild(self.document.createElement(tag))
        element.setAttribute("class", dict(attrs).get("class", ""))
        if tag not in ("br", "img", "meta"):
            self.node = element

    def handle_endtag(self, tag):
        assert self.node.tagName == tag
        self.node = self.node.parentNode

    def handle_data(self, data):
        self.node.appendChild(self.document.createTextNode(data))


def walk(node):
    yield node
    for child in node.childNodes:
        yield from walk(child)


def find_elements(node, tag: str, css_class: str) -> list:
    return [
        elem
        for elem in node.getElementsByTagName(tag)
        if css_class in elem.getAttribute("class").split()
    ]


def extract_text_nodes(node) -> list[str]:
    return [
        descendant.data for descendant in walk(node) if descendant.nodeName == "#text"
    ]


def box_rows(root) -> list[tuple]:
    selectors = (
        ("th", "infobox-header"),
        ("th", "infobox-label"),
        ("td", "infobox-data"),
    )
    rows = dict.fromkeys(
        row
        for infobox in find_elements(root, "table", "infobox")
        for row in infobox.getElementsByTagName("tr")
    )
    return [
        tuple(
            next(
                (
                    "".join(extract_text_nodes(cell))
                    for cell in find_elements(row, *selector)
                ),
                None,
            )
            for selector in selectors
        )
        for row in rows
    ]


def reference_geography(root) -> tuple:
    labels = [
        label
        for label in find_elements(root, "th", "infobox-label")
        if "".join(extract_text_nodes(label)) == "Country"
    ]
    cells = find_elements(labels[0].parentNode, "td", "infobox-data") if labels else []
    country = (
        "".join(text.strip() for text in extract_text_nodes(cells[0]))
        if cells
        else "Not found"
    )
    geo_parts = next(
        (
            "".join(extract_text_nodes(span)).split(";")
            for span in find_elements(root, "span", "geo")
        ),
        [],
    )
    coordinates = [
        float(part) if re.fullmatch(r"-?[0-9.]+", part.strip()) else None
        for part in geo_parts
    ]
    return (
        (country, *coordinates)
        if len(coordinates) == 2 and coordinates[0] is not None
        else (country, None, None)
    )


def reference_population(root, clean_text=lambda text: text) -> tuple:
    digits = year_text = ""
    remaining_nodes = list(
        itertools.dropwhile(lambda node: node.nodeValue != "Population", walk(root))
    )
    first_cell_text = next(
        (
            clean_text("".join(extract_text_nodes(node))).strip().replace(",", "")
            for node in remaining_nodes
            if node.nodeName == "td"
        ),
        "",
    )
    rows = box_rows(root)
    header_indexes = [
        index for index, row in enumerate(rows) if "Population" in (row[0] or "")
    ]
    if re.fullmatch("[0-9]+", first_cell_text):
        ancestor_rows = [
            row
            for row in root.getElementsByTagName("tr")
            if remaining_nodes[0] in walk(row)
        ]
        digits = first_cell_text
        year_text = (
            "".join(extract_text_nodes(ancestor_rows[-1])) if ancestor_rows else ""
        )
    elif header_indexes:
        year_text = rows[header_indexes[0]][0]
        following_rows = rows[header_indexes[0] + 1 :][:4]
        cells = [
            cell
            for _, label, cell in following_rows
            if "City" in (label or "") and cell is not None
        ]
        digits = re.sub("[^0-9]", "", clean_text(cells[0])) if cells else ""
    count = int(digits or 0)
    year = int([*re.findall("[0-9]{4}", year_text), 0][0]) or 2024
    size_millions = Decimal(round(count / 1e6 * 100)) / 100
    return (count, size_millions, year) if size_millions < 10**8 else (None, None, year)


@pytest.fixture(scope="module")
def trees(data_dir) -> list[tuple]:
    """Return (name, fetch time, page ID, DOM root) for each distinct fetched page, sorted by name and fetch time."""
    distinct_pages = {
        (name, fetched_at, page_id, html)
        for page_id, name, _, fetched_at, html in read_stored_rows(data_dir, CITY_PAGES)
    }
    return [
        (*row[:3], DomBuilder(row[3]).root)
        for row in sorted(row for row in distinct_pages if row[3] is not None)
    ]


@pytest.fixture(scope="module")
def newest(trees) -> dict[str, tuple]:
    return {
        name: (
            page_id,
            fetched_at,
            *reference_geography(root),
            *reference_population(root)[1:],
        )
        for name, fetched_at, page_id, root in trees
    }


@pytest.fixture(scope="module")
def new_cities(data_dir, newest) -> list[tuple]:
    existing_names = {row[1] for row in read_stored_rows(data_dir, CITY)}
    cities = []
    for name, (_, _, country, *coordinates, _, _) in newest.items():
        rounded_coords = [
            value and Decimal(str(value)).quantize(Decimal("1e-6"), ROUND_HALF_UP)
            for value in coordinates
        ]
        if (
            name not in existing_names
            and max(len(name), len(country)) <= 100
            and all(abs(value or 0) < 1000 for value in rounded_coords)
        ):
            cities.append((name, country, *rounded_coords))
    return cities


def test_infobox_rows(spark, data_dir, trees):
    expected = [
        (page_id, n, name, *row)
        for name, _, page_id, root in trees
        for n, row in enumerate(box_rows(root))
    ]
    assert_same_rows(pages.infobox_rows(spark, data_dir), expected)


def test_city_geo(spark, data_dir, trees):
    assert_same_rows(
        pages.city_geo(spark, data_dir),
        [
            (page_id, name, *reference_geography(root))
            for name, _, page_id, root in trees
        ],
    )


def test_city_population(spark, data_dir, trees):
    expected = [
        (page_id, name, *reference_population(root)) for name, _, page_id, root in trees
    ]
    assert_same_rows(pages.city_population(spark, data_dir), expected)


def test_footnote_audit(spark, data_dir, trees):
    population_counts = [
        (
            page_id,
            name,
            reference_population(root)[0],
            reference_population(root, lambda text: re.sub(r"(?s)\[.*?\]", "", text))[
                0
            ],
        )
        for name, _, page_id, root in trees
    ]
    mismatches = [row for row in population_counts if row[2] != row[3]]
    assert mismatches
    assert_same_rows(pages.population_footnote_audit(spark, data_dir), mismatches)


def test_fact_history(spark, data_dir, trees):
    expected = []
    for name, fetches in itertools.groupby(trees, key=lambda row: row[0]):
        version_groups = itertools.groupby(
            fetches,
            key=lambda row: (
                *reference_geography(row[3]),
                *reference_population(row[3])[1:],
            ),
        )
        versions = [(*next(group)[1:3], facts) for facts, group in version_groups]
        end_times = [valid_from for valid_from, _, _ in versions[1:]] + [None]
        for version, ((valid_from, page_id, facts), valid_to) in enumerate(
            zip(versions, end_times), start=1
        ):
            expected.append((name, version, page_id, valid_from, valid_to, *facts))
    assert_same_rows(pages.city_fact_history(spark, data_dir), expected)


def test_stream_keeps_latest_facts_per_city(spark, data_dir, newest):
    assert_same_rows(
        stream_city_facts(spark, data_dir),
        [(name, *facts) for name, facts in newest.items()],
    )


def test_load_cities(spark, data_dir, new_cities):
    existing = read_stored_rows(data_dir, CITY)
    inserted = [
        (city_id, *city, True)
        for city_id, city in enumerate(sorted(new_cities), start=existing[-1][0] + 1)
    ]
    assert inserted
    assert_same_rows(
        load_cities(spark, data_dir), [(*row, False) for row in existing] + inserted
    )


def test_load_population(spark, data_dir, newest, new_cities):
    names = {row[0]: row[1] for row in read_stored_rows(data_dir, CITY)}
    names.update(
        enumerate(sorted(city[0] for city in new_cities), start=max(names) + 1)
    )
    existing = read_stored_rows(data_dir, POPULATION)
    existing_keys = {(city_id, year) for _, city_id, _, year in existing}
    candidates = [
        (city_id, name, *newest[name][-2:])
        for city_id, name in names.items()
        if name in newest
    ]
    inserted = [
        row
        for row in candidates
        if row[2] is not None and (row[0], row[3]) not in existing_keys
    ]
    expected = [
        (row_id, city_id, names.get(city_id), size, year, False)
        for row_id, city_id, size, year in existing
    ]
    expected += [
        (row_id, *row, True)
        for row_id, row in enumerate(inserted, start=existing[-1][0] + 1)
    ]
    assert_same_rows(load_population(spark, data_dir), expected)


@pytest.mark.parametrize("own_limit", [None, 1 << 18])
def test_html_parsing_limits_arrow_batch_size(spark, own_limit):
    session, page_bytes = spark.newSession(), 5_000
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    html = rpad(format_string('<span class="geo">%d</span>', "id"), page_bytes, " ")
    pages_df = session.range(0, 2_000, 1, 1).withColumn("html", html)
    assert to_sorted_rows(parse_html_pages(pages_df).select("id", "geo_text")) == [
        (n, str(n)) for n in range(2_000)
    ]

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    max_batch_bytes = (
        pages_df.mapInArrow(get_batch_sizes, "size long").agg(F.max("size")).first()[0]
    )
    assert max_batch_bytes < (own_limit or 2 << 20) + 2 * page_bytes
