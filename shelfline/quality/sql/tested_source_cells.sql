WITH cells AS ${cells_of: staged_listings}
FROM ${tested_cells}
