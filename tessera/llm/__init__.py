"""Jobs that turn a raw text corpus into training data: filters, duplicate removal, mixing, packing and archives.

Every operator takes DataFrames and can be used alone; each module ends with a
ready-made job over the ``documents`` (or ``pages``) table of a data folder.
"""
