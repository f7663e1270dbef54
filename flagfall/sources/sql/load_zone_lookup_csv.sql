SELECT * FROM lookup_edition
