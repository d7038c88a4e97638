"""Training-data operators: archives, near-duplicates, search, mixing, scans, tokens.

Each module holds one operator with a general interface over DataFrames.
``quarry.llm.queries`` applies them to the corpus tables of a folder.  Nothing
else in ``quarry`` imports this subpackage.
"""
