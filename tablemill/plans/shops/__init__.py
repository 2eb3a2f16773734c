"""Jobs over crawled book shop and dump mirror pages: links, listings, books and the catalogue."""
