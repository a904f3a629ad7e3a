"""The ad-click stream: parsing, de-duplication and windowed counts."""
