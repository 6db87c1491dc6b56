-- The described sales of each tab's last copy but one.
-- uses: sheet_rows=superseded_sheet_rows, described_sales
SELECT * FROM described_sales
