from __future__ import annotations

import pyarrow as pa
import pytest

from tidewater.llm.quality import failed_lines


@pytest.mark.parametrize(("line", "fails"), [
    ("She studied graphic design in Berlin.", False), ("The catalog in the hall lists every book.", False), ("Un catálog in two volumes was printed.", False),
    ("Please sign in to read the whole story.", True), ("Log in.", True), ("To go on, click here", True),
    ("Diese Website verwendet Cookies.", True), ("Alle Rechte vorbehalten.", True), ("Ce site utilise des cookies.", True), ("© 2020 Tous droits réservés.", True),
    ("Este sitio utiliza cookies.", True), ("Todos los derechos reservados.", True), ("Sie backt Cookies für alle Kinder.", False), ("Elle défend les droits de tous.", False),
])
def test_page_furniture_is_made_of_whole_words(line, fails):
    assert failed_lines(pa.array([line]))[0].tolist() == [fails]
