"""Operations of a training-data pipeline: filtering, de-duplication, scans, tokenizing and sharding of documents.

Every operator takes a DataFrame with a key and a text column and selects just those, so other columns of the
input, whatever their names, do not matter. A NULL text counts as an empty one unless an operator says otherwise.
"""
