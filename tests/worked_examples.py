"""Synthetic results CSV and fixture page for tests, small enough to verify by hand."""

LEAGUE_CSV = b"""Div,Date,Time,HomeTeam,AwayTeam,FTHG,FTAG,FTR,HTHG,HTAG,HTR,\
HS,AS,HST,AST,HF,AF,HC,AC,HY,AY,HR,AR
X1,10/08/2024,15:00,Alder,Birch,2,0,H,1,0,H,14,7,6,2,10,12,6,4,1,2,0,1
X1,10/08/2024,15:00,Cedar,Dune,2,1,H,1,1,D,12,9,5,3,11,13,5,3,2,3,0,0
X1,17/08/2024,15:00,Birch,Cedar,1,1,D,0,0,D,10,10,4,4,9,9,5,5,1,1,0,0
X1,17/08/2024,17:30,Dune,Alder ,0,0,D,0,0,D,6,13,1,5,14,8,2,4,4,0,1,0
X1,01/09/2024,14:00,Cedar,Alder,0,2,A,0,1,A,8,15,2,7,12,10,5,5,2,1,0,0
X1,01/09/2024,16:30,Dune,Birch,1,2,A,1,0,H,9,11,3,5,15,11,3,6,3,2,0,0
"""

FIXTURE_PAGE_HTML = """<table><tbody>
<tr><td>Early v Row</td><td>12:00</td></tr>
<tr><th>Sat 15/03</th></tr>
<tr><th>&nbsp;Oak League</th></tr>
<tr><td><a>Alder</a> v Birch &amp; Co </td><td>15:00</td></tr>
<tr><td>Postponed</td><td>15:00</td></tr>
<tr><td>One v Cell</td></tr>
<tr><td> v Dune</td><td>15:00</td></tr>
</tbody><tbody>
<tr><th>Tues 18/03</th></tr>
<tr><td>Cedar v Dune v Extra</td><td>19:45</td></tr>
<tr><th> Unlisted Cup</th></tr>
<tr><td>Elm v Fir</td><td>20:00</td></tr>
</tbody></table>"""
