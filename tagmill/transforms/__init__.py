"""Built-in payload transforms, usable directly or as templates for site-specific ones.

Each module is self-contained because ingestion loads a transform by file path and function name.
"""
