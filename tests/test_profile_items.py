"""Histories and lists from captured profile cards, on a capture that is made up for the test."""

from __future__ import annotations

import datetime as dt

from firmlens.operators import profile_items as pi
from firmlens.sources.tables import SCHEMAS

DAY = dt.datetime(2024, 1, 5)


def capture(spark):
    def card(section, pos, lines, link=None, logo=None, group=None, place=None, about=None):
        return ("f1", DAY, section, pos, logo, link, group, place, [(text, style) for style, text in lines], about)

    first = card("experience", 0, [("bold", " Founder & CEO "), ("black", "Acme GmbH · Full-time"), ("grey", "Jan 2020 - Present · 4 yrs"),
                                   ("grey", "Berlin")], "https://www.proflink.example/company/acme/", "Acme logo", about=" Builds. ")
    rows = [
        first, first,
        card("experience", 1, [("bold", "Analyst"), ("grey", "2017 - 2019 · 2 yrs"), ("grey", "Munich")],
             "https://www.proflink.example/search/results/?q=beta", "Beta AG logo"),
        card("experience", 2, [("bold", "Head of Sales"), ("grey", "Mar 2015 - Dec 2016 · 1 yr")], group="Gamma", place="Hamburg"),
        card("experience", 3, [("bold", "Career Break"), ("grey", "2014 - 2015")]),
        card("experience", 4, []),
        card("education", 0, [("bold", "TU Berlin"), ("black", "MSc\nPhysics"), ("grey", "2012 - 2014 · full time"), ("grey", "Physics"),
                              ("black", None), ("blue", "x")], "https://www.proflink.example/school/tub/"),
        card("volunteering", 0, [("bold", "Mentor"), ("black", "Helpers e.V."), ("grey", "Education")], "https://www.proflink.example/x"),
        card("skill", 1, [("bold", "SQL")]), card("skill", 0, [("bold", "Python")]), card("certificate", 0, [("bold", "Cert A")]),
        card("about", 0, [], about="  Building things. "), card("location", 0, [("grey", "Berlin, Deutschland")]),
    ]
    return spark.createDataFrame(rows, SCHEMAS["profile_items"])


def test_roles(spark):
    got = {r["pos"]: tuple(r)[3:] for r in pi.extract_roles(capture(spark)).collect()}
    assert got == {
        0: ("Acme GmbH", "https://www.proflink.example/company/acme/", "Jan 2020", "Present", "Founder & CEO", "Berlin", "Jan 2020 - Present",
            54 / 12, 0.0, "Builds."),
        1: ("Beta AG", "", "2017", "2019", "Analyst", "Munich", "2017 - 2019", 25 / 12, 1.0, None),
        2: ("Gamma", "", "Mar 2015", "Dec 2016", "Head of Sales", "Hamburg", "Mar 2015 - Dec 2016", 22 / 12, 0.0, None),
        4: ("", "", None, None, None, None, None, None, None, None)}


def test_details(spark):
    got = {r["section"]: tuple(r)[4:] for r in pi.extract_details(capture(spark)).collect()}
    assert got == {
        "education": ("TU Berlin", "https://www.proflink.example/school/tub/", "2012", "2014", "MSc", None, "Physics", "2012 - 2014", 25 / 12, 1.0),
        "volunteering": ("Helpers e.V.", None, None, None, None, "Mentor", "Education", None, None, None)}


def test_lists(spark):
    assert [tuple(r) for r in pi.profile_lists(capture(spark)).collect()] == [
        ("f1", DAY, "Building things.", "Berlin, Deutschland", ["Python", "SQL"], [], ["Cert A"])]
