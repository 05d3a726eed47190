FROM extract_archive_listings UNION FROM extract_live_listings
