SELECT *
FROM (VALUES ('<40', 1, '-inf'::DOUBLE, 39), ('40-46', 2, 40, 46), ('47-53', 3, 47, 53),
             ('54-60', 4, 54, 60), ('>60', 5, 61, 'inf'::DOUBLE)
     ) AS bands(band, band_order, lowest, highest)
