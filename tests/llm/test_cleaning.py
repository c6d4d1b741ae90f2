"""Rules for single lines, on made-up notices and on prose that mentions the same things."""

from __future__ import annotations

import pytest

from cartwheel.llm.cleaning import line_fault

NOTICES = [
    "All rights reserved.",
    "© 2021 Example Ltd. All rights reserved.",
    "Licensed under CC BY-NC 4.0.",
    "Released under the MIT License.",
    "This work is licensed under the GNU General Public License, version 3.",
    "Read our privacy policy.",
    "Ce texte est publié sous licence libre.",
    "Alle Rechte vorbehalten.",
    "Este texto está disponible bajo licencia abierta.",
    "Accept cookies. " + "This page is licensed under the Apache License. " * 10,
]
PROSE = [
    "The committee spent a whole year on whether the new software should be released under the MIT License.",
    "Her lawyer read the privacy policy of every single shop before she ordered anything at all there.",
    "They ate cookies under a tree, and the children asked for more.",
    "The house was published in a magazine, and all rights were sold.",
    "A long report follows. " + "Many people read it in the quiet town near the hills. " * 8 + "All rights reserved.",
]


@pytest.mark.parametrize("line", NOTICES)
def test_notices_are_boilerplate(line):
    assert line_fault(line) == "boilerplate"


@pytest.mark.parametrize("line", PROSE)
def test_prose_stays(line):
    assert line_fault(line) is None
