-- uses: portfolio_snapshots
SELECT * FROM portfolio_snapshots
