SELECT * FROM edition_benchmarks
