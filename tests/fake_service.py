"""An in-process fake of the recall API that needs no network access."""

import re
from dataclasses import dataclass
from pathlib import Path
from urllib.parse import parse_qs, urlsplit

from tests.tables import make_page_body


@dataclass(frozen=True)
class FakeRecallApi:
    """Serve one record per entry in ``days``.

    The first ``outages`` requests for each 2021 page return HTTP 503.
    """

    days: list[str]
    log_dir: Path
    outages: int = 0

    def __call__(self, url):
        params = {
            name: values[0] for name, values in parse_qs(urlsplit(url).query).items()
        }
        start, end = re.findall(r"\d{8}", params.get("search", "00000000 99999999"))
        log_path = self.log_dir / f"{start[:4]}-{params['skip']}.log"
        with log_path.open("a") as log_file:
            log_file.write(".")
        if start.startswith("2021") and len(log_path.read_text()) <= self.outages:
            return 503, "<html>Busy</html>"
        matches = [
            {"recall_initiation_date": day} for day in self.days if start <= day <= end
        ]
        results = matches[int(params["skip"]) :][: int(params["limit"])]
        return (200, make_page_body(results, len(matches))) if results else (404, "{}")

    def requests(self, year):
        """Return the number of requests made for ``year``."""
        return sum(len(path.read_text()) for path in self.log_dir.glob(f"{year}-*.log"))
