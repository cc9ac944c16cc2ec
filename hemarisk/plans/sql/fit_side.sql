-- uses: both_sides
FROM both_sides WHERE side = 'fit'
