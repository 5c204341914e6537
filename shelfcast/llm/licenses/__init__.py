"""License detection using an exact containment join between text blocks and license templates."""

from shelfcast.llm.licenses.scanning import scan_licenses
from shelfcast.llm.licenses.templates import NAMES, TEMPLATES

__all__ = ["NAMES", "TEMPLATES", "scan_licenses"]
