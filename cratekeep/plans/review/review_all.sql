SELECT artist, album, type, path FROM review_exceptions
