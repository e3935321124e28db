"""Detect licence notices with a paragraph classifier and confirm them against templates."""

from marketframe.llm.licenses.jobs import scan_licenses, train_license_classifier

__all__ = ["scan_licenses", "train_license_classifier"]
