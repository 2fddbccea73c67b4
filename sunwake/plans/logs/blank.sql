'[\s\x0b\x85\p{Z}\x{feff}]'
