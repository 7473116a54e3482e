"""Test builders for HTML pages and API response bodies. All names, codes and figures are synthetic."""

from __future__ import annotations

import json


def infobox_row(label: str, cell: str) -> str:
    return f'<tr><th class="infobox-label">{label}</th><td class="infobox-data">{cell}</td></tr>'


def infobox_header(content: str) -> str:
    return f'<tr><th class="infobox-header">{content}</th></tr>'


def page(
    country: str = "<a>Veloria</a>",
    geo: str = "52.52; 13.405",
    header: str = "Population<div>(2022)</div>",
    figure: str = "3,596,999",
    between: str = "",
    country_label: str = "Country",
) -> str:
    rows = (
        infobox_row(country_label, country)
        + infobox_header(header)
        + between
        + infobox_row("City", figure)
    )
    return f'<table class="infobox">{rows}</table><span class="geo">{geo}</span>'


def block(time: str, temp=4.5, pop=0.0, outlook="mist", **overrides) -> dict:
    """Build a forecast block for a time in March 2025, e.g. `block("28 09:00")`."""
    return {
        "dt_txt": f"2025-03-{time}:00",
        "weather": [{"description": outlook}],
        "main": {"temp": temp, "feels_like": 1.25},
        "wind": {"speed": 3.5},
        "pop": pop,
        **overrides,
    }


def make_forecast_body(*blocks) -> str:
    return json.dumps({"list": blocks})


def search(*icao_codes) -> str:
    return json.dumps({"items": [{"icao": code} for code in icao_codes]})


def make_arrival(number, time: str, origin="ORIG", **overrides) -> dict:
    """Build an arrival record for a time in March 2025, e.g. `make_arrival("XX 1", "28 08:05")`."""
    return {
        "number": number,
        "departure": {"airport": {"icao": origin}},
        "arrival": {"scheduledTime": {"local": f"2025-03-{time}+01:00"}},
        **overrides,
    }


def make_arrivals_body(*arrivals) -> str:
    return json.dumps({"arrivals": arrivals})
