"""A synthetic tournament of four teams and five matches, small enough to verify by hand.

It covers each common data quality issue: a misspelt team and stadium, a goal assigned to the wrong
match, inconsistent goal type casing, names with and without accents, and players who appear in
only one of the attack and defence tables.
"""

from pathlib import Path

EDITION = (7, 2030)

CSV_FILES = {
    "teams": """team_id,team_name,manager
1,Åland,Ida Berg
2,Brook,
3,Cliff,Jo Roe
4,Dune,Al Poe
""",
    "venues": """stadium_id,stadium_name,city,country
1,NorthPark,Quay,Westia
2,Old Ground,Mere,Estia
""",
    "players": """player_id,player_name,player_age,playing_role,team_name
1,Ines Muniz,24,Forward,Åland
2,Søren Øby,31,Midfielder,Åland
3,Tavo,33,Goalkeeper,Brook
4,Tavo Reis,22,Forward,Brook
5,Cy Fell,27,Defender,Cliff
6,Dee Sand,20,Forward,Dune
""",
    "matches": """No,Type,Group,Home,HTG,ATG,Away,Winner,POTM,Stadium,City,Referee,Result
1,Group Stage,A,Åland,2,0,Cliff,Åland,Inés Muñiz,NorthPark,Quay,Ana Sol,FT
2,Group Stage,A,Brook,0,0,Dune,Draw,Tavo,Northpark,Quay,Ana Maria Sol,FT
3,Group Stage,A,Aland,0,1,Brook,Brook,Tavo Reis,Old Ground,Mere,Bo Lund,FT
4,Knockouts,3rd Place,Cliff,0,1,Dune,Dune,Dee Sand,Old Ground,Mere,Bo Lund,AET
5,Knockouts,Final,Aland,1,1,Brook,Aland,Soren Oby,NorthPark,Quay,Ána Sol,Pen
""",
    "match_stats": """match_no,team,possession,xG,shots,on_target,BCM,yellow_c,red_c,fouls
1,Åland,61,1.5,10,5,1,1,0,10
1,Cliff,39,0.2,2,0,0,2,1,14
2,Brook,50,0.9,8,2,2,0,0,9
2,Dune,50,0.4,4,3,0,1,0,11
3,Åland,60,1.1,9,4,1,0,0,8
3,Brook,40,0.6,5,2,0,3,0,15
4,Cliff,45,0.5,6,1,0,1,0,12
4,Dune,55,1.3,6,3,1,1,0,13
5,Åland,52,1.4,11,6,2,2,0,12
5,Brook,48,0.3,7,1,0,2,0,12
""",
    "goals": """goal_no,scored_for,scored_by,minute,half,assist_by,goal_type,scored_ag,match_no
1,Åland,Inés Muñiz,47,2,Soren Oby,Header,Cliff,1
2,Åland,Cy Fell,48,1,,Own goal,Cliff,1
3,Brook,Tavo Reis,15,1,,Free kick,Åland,2
4,Dune,Dee Sand,104,ET-1,,Penalty,Cliff,4
5,Åland,Ines Muniz,16,1,Søren Øby,Regular,Brook,5
6,Brook,Tavo Reis,90,2,Tavo,Regular,Åland,5
""",
    "attack_stats": """player_name,team_name,match_no,goals,assists,xG,BCM,dribbles,chances
Inés Muñiz,Åland,1,1,0,0.8,1,2,0
Soren Oby,Åland,1,0,1,0.1,0,1,3
Tavo Reis,Brook,3,1,0,0.1,0,4,1
Dee Sand,Dune,4,1,0,0.8,1,0,0
Ines Muniz,Åland,5,1,0,0.7,2,1,0
Soren Oby,Åland,5,0,1,0.4,0,0,2
Tavo Reis,Brook,5,1,0,0.2,0,3,0
Tavo,Brook,5,0,1,0,0,0,1
""",
    "defencestats": """player_name,team_name,match_no,tackles,recoveries,saves
Ines Muniz,Åland,1,0,2,0
Søren Øby,Åland,1,3,5,0
Cy Fell,Cliff,1,6,4,0
Tavo,Brook,2,0,7,3
Tavo,Brook,5,0,6,5
""",
    "teamstats": """TEAM,MATCHES,GOALS,AVG_POS,xG,SHOTS,ON_TARGET,BCM,YELLOW_C,RED_C,FOULS
Åland,3,3,58.0,4.0,30.0,15.0,4.0,3.0,0.0,30.0
Brook,3,2,46.0,1.8,20.0,5.0,2.0,5.0,0.0,36.0
Cliff,2,0,42.0,0.7,9.0,1.0,0.0,3.0,1.0,26.0
Dune,2,1,53.0,1.7,10.0,6.0,1.0,2.0,0.0,24.0
""",
    "playersstats": """PLAYER,POSITION,TEAM,GOALS,ASSISTS,xG,BCM,DRIBBLES,CC,TACKLES,REC,SAVES
Inés Muñiz,Forward,Åland,2.0,0.0,1.5,3.0,3.0,0.0,0.0,2.0,0.0
Tavo Reis,Forward,Brook,2.0,0.0,0.3,0.0,7.0,1.0,0.0,0.0,0.0
""",
    "fixes": """fix_id,kind,goal_no,match_no,wrong_name,right_name
1,goal,3,3,,
2,team,,,Aland,Åland
3,stadium,,,Northpark,NorthPark
""",
    "history": """competition_id,year,host,champion,teams,matches,goals,goals_per_match,draw_pct
7,2018,Estia,Dune,32,64,160,2.5,0.25
7,2022,Westia,Brook,32,16,16,1.0,0.125
""",
}


def write_cup_csvs(output_dir: Path, **overrides: str) -> str:
    """Write the tournament's CSV files, replacing the content of any named in ``overrides``."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text in (CSV_FILES | overrides).items():
        (output_dir / f"{name}.csv").write_text(text, encoding="utf-8", newline="\r\n")
    return str(output_dir)
