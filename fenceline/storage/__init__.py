"""Tables and files that jobs write under the data lake root.

Existing output is only ever superseded by writing its replacement.
"""
