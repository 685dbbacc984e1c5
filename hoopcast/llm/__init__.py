"""Text preprocessing for language-model training: extraction, filtering, deduplication and packing.

Operators take DataFrames and read only the columns they name, so other columns can have any name.
`jobs` applies each operator to the tables in a data directory. The rest of the library does not
depend on this package.
"""
