-- The ratio of the rank in the column `cell`, or null if it is invalid.
[ratio FOR ratio IN [coalesce(
    ${rank_sides}[1] / nullif(${rank_sides}[2], 0),
    month(cell.ts) / day(cell.ts) / year(cell.ts)
)] IF ratio <= 1][1]
