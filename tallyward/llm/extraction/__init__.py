"""Main-text extraction from HTML with a recurrent sequence labelling model.

Based on Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model" (2020). ``leaves`` splits a page
into text blocks, ``features`` extracts their features, and ``network`` labels each block with the whole page as
context. ``training`` fits the network, and ``main_text`` applies it to a DataFrame of pages.
"""
